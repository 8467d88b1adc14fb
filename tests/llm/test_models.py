"""The learned operators: exact search, held-out accuracy and odd rows."""

import random

import numpy as np
from linkgraph.llm.secrets import find_candidates, scan_secrets
from linkgraph.llm.site_quality import classify_quality, keep_good_documents
from linkgraph.llm.toxicity import NearestExamples, score_toxicity

# Invented words; "zorgal", "mirtek" and "blathu" stand for insults in the made-up texts below.
PLAIN = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "pu", "ra") for b in ("den", "fal", "gor", "hin", "jos", "kum", "lat")]
RUDE = ("zorgal", "mirtek", "blathu")


def invented(rng, rude, n=60):
    words = rng.choices(PLAIN, k=n)
    for _ in range(4 * rude):
        words[rng.randrange(n)] = rng.choice(RUDE) + rng.choice(("", "s", "en", "ing"))
    return " ".join(words)


def test_search_equals_all_cosines():
    rng = random.Random(8)
    examples = [(i, invented(rng, i % 3 == 0), int(i % 3 == 0)) for i in range(600)]
    model = NearestExamples(examples, 0.3)
    vectors = np.zeros((len(model.ids), len(model.terms)))
    place = {d: i for i, d in enumerate(model.ids)}
    for doc_id, text, _ in examples:
        if doc_id in place:
            terms, weights = model.vector(model.counts(text))
            vectors[place[doc_id], terms] = weights
    for _ in range(50):
        terms, weights = model.vector(model.counts(invented(rng, True)))
        cosines = vectors[:, terms] @ weights
        _, found = model.nearest(terms, weights)
        assert np.allclose(found, np.sort(cosines[cosines > 0])[::-1][:model.neighbours])


def test_toxicity_of_texts_not_learned_from(spark):
    rng = random.Random(9)
    rows = [(i, invented(rng, i % 4 == 0), i % 4 == 0) for i in range(1200)] + [(5000, None, None), (5001, "", None), (None, "kaden", None)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows[:900]] + [(None, 1), (7, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    held_out = rows[900:1200]
    assert sum((got[i] >= 0.5) == y for i, _, y in held_out) >= 0.97 * len(held_out)
    assert got[5000] < 0.5 and got[5001] < 0.5
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), labels).collect() == []


def test_toxic_examples_with_rare_words_are_found():
    rng = random.Random(13)
    # "quobbel" stands for an insult that only one labelled example has; "vraxin lopter" is made up, too.
    rare = invented(rng, False) + " quobbel quobbel quobbel"
    unlike = "vraxin lopter"
    examples = [(i, invented(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(800)] + [(900, rare, 1), (901, unlike, 1), (902, "", 0)]
    model = NearestExamples(examples, 0.25)
    (copy, first), (other, second), (words, third), (plain, _), (empty, none) = model.scores(
        [rare, unlike, "quobbel lopter", examples[1][1], ""]
    )
    assert copy >= 0.5 and other >= 0.5 and words >= 0.5 and plain < 0.5 and empty == 0.25
    assert first[0] == 900 and second[0] == 901 and set(third) == {900, 901} and none == []
    assert len(model.ids) == len(examples)


def test_quality_of_texts_and_sites(spark):
    rng = random.Random(10)
    junk = lambda: " ".join(rng.choice(PLAIN).upper() + "!!" for _ in range(80))
    good = lambda: ". ".join(invented(rng, False, 9).capitalize() for _ in range(8)) + "."
    rows = [(i, good() if i % 4 else junk(), f"site{i % 5}", "en") for i in range(800)]
    rows += [(900 + i, junk(), "spam", "en") for i in range(60)] + [(990, None, None, None), (991, "", "spam", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").repartition(4)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(500)], "doc_id long, quality int")
    got = {r.doc_id: r for r in classify_quality(docs, labels).collect()}
    assert len(got) == len(rows)
    assert sum(got[i].kept == (i % 4 > 0) for i in range(500, 800)) >= 290
    assert got[900].site_rate < 0.3 < got[1].site_rate
    kept = keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in got.values())
    assert {r.kept for r in classify_quality(docs, labels.limit(0)).collect()} == {True}
    assert classify_quality(docs.limit(0), labels).collect() == []


def test_secrets_are_told_from_other_findings(spark):
    rng = random.Random(11)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    # Credentials made up for the test.
    texts = [(i, f"{invented(rng, False, 5)} {'token =' if i % 2 else 'commit'} \"{key()}\" {invented(rng, False, 5)}", "src/app") for i in range(600)]
    docs = spark.createDataFrame([*texts, (700, None, None), (701, "", "x"), (702, "nothing", None)], "doc_id long, text string, source string")
    found = find_candidates(docs)
    assert found.count() == 600
    judged = found.where("doc_id < 400").selectExpr("*", "cast(doc_id % 2 as int) is_secret")
    got = {r.doc_id: r for r in scan_secrets(docs, judged).collect()}
    assert sum(got[i].is_secret == bool(i % 2) for i in range(400, 600)) >= 190
    assert docs.where("doc_id = 5").first().text[got[5].begin:got[5].begin + got[5].length] == got[5].candidate
    assert {r.is_secret for r in scan_secrets(docs, judged.where("is_secret = 1")).collect()} == {True}
    assert scan_secrets(docs.limit(0), judged).collect() == []


def test_a_documents_own_evidence_counts_once(spark):
    rng = random.Random(5)
    # Texts made up for the test: good ones of words, bad ones of signs; every tenth site has one document only.
    text = lambda good: invented(rng, False, 40) if good else "".join(rng.choices("#*$%&|<> 0", k=200))
    rows = [(i, text(i % 3), f"own {i}" if i % 10 == 0 else f"shared {i % 4}", "en") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    got = {r.doc_id: r for r in classify_quality(docs, labels).collect()}
    alone = {round(got[i].site_rate, 9) for i in range(0, 300, 10)}
    assert len(got) == 300 and len(alone) == 1  # without other documents, a site has the rate of the corpus
    assert all(abs(got[i].site_rate - got[i].section_rate) < 0.2 for i in got)
