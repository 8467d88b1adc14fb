"""Near duplicates by SimHash fingerprints a few bits apart.

Texts become 64-bit fingerprints of their word shingles.  Two fingerprints at
most ``max_bits`` apart differ in at most that many of the fingerprint's equal
sections, so they meet in a bucket for each way of leaving out that many
sections.  With two bits and eight sections a bucket varies in 16 bits: it holds
at most 65,536 distinct fingerprints however many documents there are.

Within buckets the distances are computed bit-sliced: fingerprints lie in
vertical bit planes, 64 to a machine word, and one pass over the planes updates
64 distances at once in carry-save counters.  Words whose lanes have all passed
the radius are abandoned on the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions.shipping import ship_by_value
from linkgraph.llm.components import connected_components
from linkgraph.llm.workers import small_batches
from linkgraph.session import materialize

ship_by_value(__name__)

SEED = 42
SECTIONS = 8
#: Pairs of a fingerprint and a word of 64 others compared at a time.
PAIRS_AT_ONCE = 1 << 19
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is in over half of the shingles' hashes."""
    words = text.lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles, n = [b" ".join(words)], 1
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))), len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", n).view(np.uint8).reshape(n, 8)
    counts = np.concatenate([np.bincount(hashes[:, i], minlength=256) @ _BITS_OF_BYTE for i in range(8)])
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, bits) of every document; a null or blank text has no shingles and bits 0."""
    small_batches(docs.sparkSession)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t or b"", shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(np.array(values, "<u8").view("<i8"))], ["doc_id", "bits"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(of_batches, "doc_id long, bits long")


def close_pairs(values: np.ndarray, ends: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs i < j < ends[i] of 64-bit values at most `radius` bits apart."""
    n = len(values)
    padded = np.zeros((n + 63) // 64 * 64, "<u8")
    padded[:n] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
    first_word, last_word = (np.arange(n) + 1) // 64, (ends - 1) // 64
    words = np.where(ends - 1 > np.arange(n), last_word - first_word + 1, 0)
    upto = np.cumsum(words)
    found, start = [], 0
    while start < n:
        stop = max(start + 1, int(np.searchsorted(upto, upto[start] - words[start] + PAIRS_AT_ONCE, "right")))
        some = np.arange(start, stop)
        row = np.repeat(some, words[some])
        word = np.arange(len(row)) - np.repeat(upto[some] - words[some] - upto[start] + words[start], words[some])
        word += first_word[row]
        found.append(_close_lanes(values, planes, row, word, ends, radius))
        start = stop
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def _close_lanes(values, planes, row, word, ends, radius):
    """Compare each row's value with the 64 values of a word."""
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    below = np.clip(row + 1 - 64 * word, 0, 63).astype(np.uint64)
    above = np.clip(64 * (word + 1) - ends[row], 0, 63).astype(np.uint64)
    lanes = (full << below) & (full >> above)
    counters = [np.zeros(len(row), np.uint64) for _ in range(max(1, radius.bit_length()))]
    for bit in range(64):
        own = (values[row] >> np.uint64(bit)) & np.uint64(1)
        carry = planes[bit][word] ^ (np.uint64(0) - own)
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        lanes &= ~carry  # the counters ran over
        if bit % 8 == 7:
            more, equal = np.zeros(len(row), np.uint64), np.full(len(row), full)
            for k in reversed(range(len(counters))):
                if radius >> k & 1:
                    equal = equal & counters[k]
                else:
                    more, equal = more | (equal & counters[k]), equal & ~counters[k]
            lanes &= ~more
            if not (keep := lanes != 0).all():
                row, word, lanes, counters = row[keep], word[keep], lanes[keep], [c[keep] for c in counters]
    hit, lane = np.nonzero(np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return row[hit], 64 * word[hit] + lane


def _group(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of n items is linked with, directly or not."""
    root = np.arange(n)
    while True:
        new, low = root.copy(), np.minimum(root[a], root[b])
        for x in (a, b, root[a], root[b]):
            np.minimum.at(new, x, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _bucket_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links that join the close fingerprints of each bucket; rows come sorted by bucket."""
    held: list[np.ndarray] = []

    def links(rows: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(0)))
        sizes = np.diff(np.append(starts, rows.shape[1]))
        ends = np.repeat(starts + sizes, sizes)
        shared = np.repeat(sizes > 1, sizes)
        kept, ends = rows[:, shared], (ends - np.cumsum(~shared)[ends - 1])[shared]
        a, b = close_pairs(kept[2].view("<u8"), ends, radius)
        root = _group(kept.shape[1], a, b)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.record_batch([pa.array(kept[3][linked]), pa.array(kept[3][root[linked]])], ["a", "b"])

    waiting = 0
    for batch in batches:
        held.append(np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns], "<i8").reshape(4, -1))
        waiting += batch.num_rows
        if waiting >= 1 << 16:
            rows = np.concatenate(held, axis=1)
            new = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(0))
            held = [rows]
            if len(new):  # the last bucket may go on in the next batch
                yield links(rows[:, :new[-1] + 1])
                held = [rows[:, new[-1] + 1:]]
            waiting = held[0].shape[1]
    if waiting:
        yield links(np.concatenate(held, axis=1))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and group of every document.

    Returns (doc_id, fingerprint, component_id), one row for each row of `docs`:
    the fingerprint as 16 hex digits, and the smallest doc_id that can be reached
    over fingerprints at most `max_bits` apart.  Null, empty and blank texts have
    fingerprint zero and are linked like any other.  Rows with a null doc_id take
    part, but never name a group.  Other columns of `docs` are not looked at.
    """
    if not 0 <= max_bits < SECTIONS:
        raise ValueError(f"max_bits must lie between 0 and {SECTIONS - 1}")
    marks = materialize(fingerprints(docs, shingle_words))
    nodes = marks.groupBy("bits").agg(F.min("doc_id").alias("node"))
    width = 64 // SECTIONS
    masks = []
    for left_out in combinations(range(SECTIONS), max_bits):
        mask = sum(((1 << width) - 1) << (width * s) for s in range(SECTIONS) if s not in left_out)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    buckets = (
        nodes.where("node is not null")
        .select(F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in masks])).alias("way", "shared"), "bits", "node")
        .select(F.col("way").cast("long"), "shared", "bits", "node")
    )
    links = (
        buckets.repartition("way", "shared").sortWithinPartitions("way", "shared")
        .mapInArrow(lambda batches: _bucket_links(batches, max_bits), "a long, b long")
    )
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "member")
    named = nodes.join(groups, F.col("node") == F.col("member"), "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")
    )
    return marks.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """`docs` without near duplicates: of each group the document with the smallest doc_id stays.

    Columns stay as they are.  Rows that repeat a doc_id count as one document and
    stay or go together; rows with a null doc_id can't be told apart and stay.
    """
    copies = near_duplicates(docs, shingle_words, max_bits).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
