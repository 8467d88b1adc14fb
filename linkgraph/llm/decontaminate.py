"""Benchmark text inside training documents, found with suffix arrays.

Every task sorts the suffixes of its share of the corpus (a shard) and looks up
each benchmark suffix by binary search.  A match counts from `window` words on,
or from the whole item where that is shorter; matches are followed as far as
they go, which gives the longest verbatim match and where it lies.

Words the benchmark doesn't have can't be part of a match, so only runs of its
own words enter the suffix array.  The benchmark is the query set of this search:
it is read in blocks of bounded size, and every block searches every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions.shipping import ship_by_value
from linkgraph.llm.workers import small_batches

ship_by_value(__name__)

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # of lower-cased text: ASCII letters and digits, and all beyond ASCII
#: Benchmark words in one block, and corpus words in one suffix array.
BLOCK_WORDS = 2_000_000
SHARD_WORDS = 2_000_000
RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()),
    ("matches", pa.list_(pa.struct([("item_id", pa.string()), ("begin", pa.int64()), ("length", pa.int64()), ("item_begin", pa.int64())]))),
])


def words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


@dataclass
class Block:
    """Some benchmark items: the code of each word, their distinct windows, and the items that have them."""

    codes: dict[bytes, int]
    windows: np.ndarray  # one row each; a shorter window ends in -1
    lengths: np.ndarray
    first: np.ndarray  # windows[i] is in owners[first[i]:first[i + 1]]
    owners: np.ndarray  # (item, word position in the item)
    items: list[str]


def make_block(items: list[tuple[str, list[bytes]]], window: int) -> Block:
    codes: dict[bytes, int] = {}
    seen: dict[tuple, dict[int, int]] = {}
    for i, (_, text) in enumerate(items):
        row = [codes.setdefault(w, len(codes) + 1) for w in text]
        for at in range(max(1, len(row) - window + 1) if row else 0):
            seen.setdefault(tuple(row[at:at + window]), {}).setdefault(i, at)
    windows = np.full((len(seen), window), -1, np.int64)
    for i, w in enumerate(seen):
        windows[i, :len(w)] = w
    first = np.cumsum([0, *map(len, seen.values())])
    owners = np.array([pair for own in seen.values() for pair in own.items()], np.int64).reshape(-1, 2)
    return Block(codes, windows, (windows > 0).sum(1), first, owners, [name for name, _ in items])


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of `text` in the order of the suffixes that start there, by prefix doubling up to `depth` words."""
    rank, step = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while step < depth:
        later = np.zeros_like(rank)
        later[:-step or None] = rank[step:] + 1
        rank = np.unique(rank * (len(text) + 1) + later, return_inverse=True)[1]
        step *= 2
    return np.argsort(rank, kind="stable")


def _bound(text: np.ndarray, order: np.ndarray, windows: np.ndarray, upper: bool) -> np.ndarray:
    """For each window the number of suffixes that sort before it, or with `upper` not after it."""
    low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(order))
    columns = np.arange(windows.shape[1])
    while (open_ := low < high).any():
        middle = (low + high) // 2
        suffix = text[order[np.minimum(middle, len(order) - 1)][:, None] + columns]
        differs = (suffix != windows) & (windows >= 0)
        at = differs.argmax(1)[:, None]
        less = np.take_along_axis(suffix < windows, at, 1)[:, 0] & differs.any(1)
        before = less | (~differs.any(1) if upper else False)
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low


def search(texts: list[np.ndarray], block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Find the block's windows in coded texts.

    Returns spans (text, begin, end) hit by any window, and the matches
    (text, begin, length, item, position in the item), each followed as far as it goes.
    """
    none = np.zeros((0, 3), np.int64), np.zeros((0, 5), np.int64)
    if not len(block.windows) or not texts:
        return none
    whole = np.concatenate([x for t in texts for x in (t, [0])])
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], whole != 0, [0]]).astype(np.int8)))
    begins, ends = edges[::2], edges[1::2]
    long = ends - begins >= block.lengths.min()
    begins, sizes = begins[long], (ends - begins)[long] + 1  # each run with the 0 behind it
    if not len(begins):
        return none
    place = np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
    width = block.windows.shape[1]
    text = np.append(whole[place], np.zeros(width, np.int64))
    order = suffix_array(text[:len(place)], width)
    found = []
    for i in range(0, len(block.windows), 65_536):
        some = block.windows[i:i + 65_536]
        low, high = _bound(text, order, some, False), _bound(text, order, some, True)
        n = high - low
        at = order[np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)]
        found.append(np.column_stack([place[at], np.repeat(np.arange(i, i + len(some)), n)]))
    at, window = np.concatenate(found).T
    if not len(at):
        return none
    # words under any window, as spans
    change = np.zeros(len(whole) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + block.lengths[window], -1)
    covered = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change) > 0, [0]]).astype(np.int8)))
    text_of = np.searchsorted(starts, covered[::2], "right") - 1
    spans = np.column_stack([text_of, covered[::2] - starts[text_of], covered[1::2] - starts[text_of]])
    # a match goes on while the next word of the item follows in the document
    n = np.diff(block.first)[window]
    owner = block.owners[np.arange(n.sum()) + np.repeat(block.first[window] - np.cumsum(n) + n, n)]
    at, length = np.repeat(at, n), np.repeat(block.lengths[window], n)
    by = np.lexsort((at, at - owner[:, 1], owner[:, 0]))
    at, length, owner = at[by], length[by], owner[by]
    new = np.append(True, (np.diff(at) != 1) | (np.diff(owner[:, 0]) != 0) | (np.diff(owner[:, 1]) != 1))
    first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(at)) - 1
    text_of = np.searchsorted(starts, at[first], "right") - 1
    return spans, np.column_stack([text_of, at[first] - starts[text_of], at[last] + length[last] - at[first], owner[first]])


def _benchmark_blocks(benchmark: DataFrame, window: int) -> Iterator[Block]:
    held, size = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if item_id is not None and (found := words(text)):
            held.append((item_id, found))
            size += len(found)
        if size >= BLOCK_WORDS:
            yield make_block(held, window)
            held, size = [], 0
    if held:
        yield make_block(held, window)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """What each document shares with the benchmark.

    Returns (doc_id, n_words, n_hit, matches), one row for each row of `docs`:
    `n_hit` counts the words inside any matching window, `matches` lists verbatim
    matches with the item, the first word and length in the document, and the
    first word in the item.  Null and empty texts have no words; items without
    words or without an id are never found.
    """
    spark = docs.sparkSession
    small_batches(spark)
    blocks = [spark.sparkContext.broadcast(b) for b in _benchmark_blocks(benchmark, window)]

    def shard(ids: list, texts: list[list[np.ndarray]], sizes: list[int]) -> pa.RecordBatch:
        spans: list[list[tuple]] = [[] for _ in ids]
        matches: list[list[dict]] = [[] for _ in ids]
        for b, coded in zip(blocks, texts):
            hit, found = search(coded, b.value)
            for i, begin, end in hit.tolist():
                spans[i].append((begin, end))
            for i, begin, length, item, item_begin in found.tolist():
                matches[i].append({"item_id": b.value.items[item], "begin": begin, "length": length, "item_begin": item_begin})
        hits = []
        for own in spans:
            total = done = 0
            for begin, end in sorted(own):
                total, done = total + max(0, end - max(begin, done)), max(done, end)
            hits.append(total)
        return pa.record_batch([pa.array(x, t) for x, t in zip((ids, sizes, hits, matches), RESULT.types)], RESULT)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = [b.value.codes.get for b in blocks]
        ids, sizes, texts, waiting = [], [], [[] for _ in blocks], 0
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = words(text)
                ids.append(doc_id)
                sizes.append(len(own))
                waiting += len(own)
                for get, coded in zip(codes, texts):
                    coded.append(np.fromiter(map(get, own, repeat(0)), np.int64, len(own)))
            if waiting >= SHARD_WORDS:
                yield shard(ids, texts, sizes)
                ids, sizes, texts, waiting = [], [], [[] for _ in blocks], 0
        yield shard(ids, texts, sizes)

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, n_words long, n_hit long, matches array<struct<item_id string, begin long, length long, item_begin long>>"
    )


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """`docs` without the documents that hold benchmark text; rows with a null doc_id stay."""
    affected = benchmark_matches(docs, benchmark, window).where("n_hit > 0").select("doc_id")
    return docs.join(affected, "doc_id", "left_anti").select(*docs.columns)
