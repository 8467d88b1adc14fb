"""Packing: every piece placed once, gapless sequences, and a count near the lower bound."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from linkgraph.llm.packing import fullest, pack_documents, plan_sequences

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_fullest_combination_equals_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        items = [rng.randint(1, 40) for _ in range(rng.randint(1, 9))]
        room = rng.randint(0, 90)
        best = max(s for n in range(len(items) + 1) for c in combinations(items, n) if (s := sum(c)) <= room)
        chosen = fullest(Counter(items), sorted(set(items), reverse=True), room)
        assert sum(chosen) == best and not Counter(chosen) - Counter(items)


def test_plan_is_near_the_lower_bound():
    rng = random.Random(2)
    counts = Counter(min(4096, int(rng.lognormvariate(6, 1)) + 1) for _ in range(200_000))
    plan = plan_sequences(counts, 4096)
    placed = Counter()
    for repeats, chosen in plan:
        assert sum(n * c for n, c in chosen.items()) <= 4096
        for n, c in chosen.items():
            placed[n] += repeats * c
    assert placed == counts
    assert sum(r for r, _ in plan) <= -(-sum(n * c for n, c in counts.items()) // 4096) * 1.002 + 1


def test_pieces_fill_sequences_without_gaps(spark):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    texts = [None, "", "same", "same", "same"] + ["word " * rng.randint(1, 900) for _ in range(300)] + ["several words " * 9000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string").repartition(6)
    rows = pack_documents(docs, VOCABULARY, end_id=1, capacity=512).collect()
    whole = Tokenizer.from_file(VOCABULARY)
    expected = {}
    for i, t in enumerate(texts):
        ids = np.array(whole.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        for piece, at in enumerate(range(0, len(ids), 512)):
            expected[i, piece] = (at, len(ids[at:at + 512]), zlib.crc32(ids[at:at + 512].tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= -(-sum(r.length for r in rows) // 512) + 2


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY, 1).collect() == []
