"""Licence scans against plain Python on small, made-up texts."""

import random
import re

from linkgraph.llm.licenses import PHRASES, scan_licenses

NOTICES = [
    "Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0.",
    "This work is licensed under the GNU General Public License, version 3.", "cc by nc cc by nc",
]


def _plain_scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    starts, labels = [], set()
    for phrase, label in PHRASES.items():
        p = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(p)] == p]
        starts += at
        labels |= {label} if at else set()
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))


def test_phrases_and_notices(spark):
    rng = random.Random(4)
    filler = ["under", "the", "license", "Éclair", "ÀB", "2", "words", "mitten", "\n", "—", "version", "general"]
    texts = [None, "", " ", "...", "under the mit license", "Under the MIT", "license version 3"]
    for i in range(150):
        parts = rng.choices(filler, k=rng.randint(0, 12)) + rng.choices(NOTICES, k=rng.choice([0, 1, 1, 2])) + rng.choices(filler, k=4)
        texts.append(rng.choice([" ", ", "]).join(parts))
    texts.append("word " * 200_000 + NOTICES[3])
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], "x")], "doc_id long, text string, words string")
    rows = scan_licenses(table.repartition(4)).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = texts[r.doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == _plain_scan(text), text
        gpl = {"gpl-3"} if re.search("gnu general public license, version 3", text or "", re.I) else set()
        assert set(filter(None, r.labels.split(","))) == set(filter(None, r.base_labels.split(","))) | gpl
        assert (r.score > 0) == (r.labels != "") and 0 <= r.score <= 1
    assert scan_licenses(table.limit(0)).collect() == []


def test_key_phrase_must_stand_in_its_place(spark):
    texts = ["licensed under the gnu general public license version 3", "licensed under the gnu general public license version 4",
             "gnu and general and public talk of version 3"]
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in got} == {0: "gpl-3", 1: "", 2: ""}
