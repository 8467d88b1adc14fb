"""Near duplicates against a brute-force comparison of all pairs."""

import random

import numpy as np
import xxhash
from linkgraph.llm import simhash
from linkgraph.llm.components import connected_components


def brute_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    h = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def brute_groups(prints):
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[a] > group[b] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a], changed = group[b], True
    return group


def test_equals_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(50)] + ["É", "ß", "Ünï"]
    base = [" ".join(rng.choices(vocabulary, k=300)) for _ in range(6)]
    texts = [None, "", " \n\t", "Two words", "two words", "A b c", "a B\tc"]
    for t in base:
        words = t.split()
        for _ in range(12):
            w = list(words)
            w[rng.randrange(len(w))] = "changed"
            words = w if rng.random() < 0.5 else words
            texts.append(" ".join(w))
        texts.append(t.upper())
    rows = [(i * 7 + 1, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(5)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {d: brute_fingerprint(t) for d, t, _ in rows}
    assert {d: p for d, (p, _) in got.items()} == prints
    assert {d: g for d, (_, g) in got.items()} == brute_groups(prints)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(brute_groups(prints).values())


def test_bit_sliced_distances():
    rng = np.random.default_rng(0)
    centre = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    values = np.concatenate([c ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for c in centre])
    ends = np.repeat([130, 131, len(values)], [130, 1, len(values) - 131])
    for radius in (0, 1, 2, 3, 4):
        expected = {(i, j) for i in range(len(values)) for j in range(i + 1, ends[i])
                    if int(values[i] ^ values[j]).bit_count() <= radius}
        a, b = simhash.close_pairs(values, ends, radius)
        assert len(a) == len(expected) and set(zip(a.tolist(), b.tolist())) == expected


def test_no_documents_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).collect() == []
    docs = spark.createDataFrame([(5, "same text here"), (5, "same text here"), (9, "same text here"), (None, None)], schema)
    assert sorted(r.component_id or -1 for r in simhash.near_duplicates(docs).collect()) == [-1, 5, 5, 5]
    assert sorted((r.doc_id or -1) for r in simhash.keep_one_of_each(docs).collect()) == [-1, 5, 5]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3), (None, 4)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(200, 260)}}
