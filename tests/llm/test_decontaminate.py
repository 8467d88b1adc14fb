"""Benchmark matches against a direct comparison of all windows."""

import random

import pytest
from linkgraph.llm import decontaminate
from linkgraph.llm.decontaminate import benchmark_matches, without_benchmark_text, words


def brute(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        theirs = words(item)
        for at in range(max(1, len(theirs) - window + 1) if theirs else 0):
            part = theirs[at:at + window]
            for i in range(len(own) - len(part) + 1):
                if own[i:i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    found.add(str(item_id))
    return len(own), len(hit), found


@pytest.mark.parametrize("block_words", [2_000_000, 60])
def test_equals_direct_comparison(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block_words)
    rng = random.Random(5)
    common = ["the", "of", "été", "a1", "und"]
    text = lambda n, extra=(): " ".join(rng.choices([*common, *extra], k=n))
    items = [(i, text(30, [f"item{i}"])) for i in range(8)] + [(20, "Short, item!"), (21, None), (22, "…?"), (23, "the the"), (24, "the " * 30)]
    docs = [(0, None), (1, ""), (2, "a SHORT item."), (3, "the " * 50)]
    for i in range(4, 60):
        item = rng.choice(items[:8])[1].split()
        cut = rng.randint(5, 30)
        docs.append((i, f"{text(rng.randint(0, 40), ['x'])} {' '.join(item[:cut])}, {text(15, ['y'])} {' - '.join(item[-11:])}"))
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, {m.item_id for m in r.matches}) for r in benchmark_matches(table, benchmark).collect()}
    expected = {d: brute(t, items) for d, t in docs}
    assert got == expected
    clean = without_benchmark_text(table, benchmark)
    assert {r.doc_id for r in clean.collect()} == {d for d, (_, hit, _) in expected.items() if not hit}


def test_longest_match_and_its_place(spark):
    item = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, "before it " + " ".join(f"W{i}" for i in range(5, 32)) + " after")], "doc_id long, text string")
    row = benchmark_matches(docs, spark.createDataFrame([("q7", item)], "item_id string, text string")).first()
    assert [m.asDict() for m in row.matches] == [{"item_id": "q7", "begin": 2, "length": 27, "item_begin": 5}]
    assert row.n_hit == 27


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text"), (None, "more")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert {r.n_hit for r in benchmark_matches(docs, nothing).collect()} == {0}
    assert benchmark_matches(docs.limit(0), nothing).collect() == []
