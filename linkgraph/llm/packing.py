"""Packing documents into training sequences with minimum bin slack.

Only lengths matter for packing, and there are at most `capacity` of them, so the
plan is made from their counts: each pattern takes the longest piece left and
the fullest feasible combination of others beside it, found by a subset-sum
over a bitset, and is repeated as often as the counts allow.  Spark counts the
lengths and hands every piece its place; the plan's size doesn't grow with the
number of documents.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.functions.shipping import ship_by_value
from linkgraph.llm.tokens import read_vocabulary, text_encoder
from linkgraph.llm.workers import small_batches
from linkgraph.session import materialize

ship_by_value(__name__)


def fullest(counts: dict[int, int], lengths: list[int], room: int) -> list[int]:
    """The lengths, each at most counts[length] times, with the largest sum up to `room`.

    `lengths` are tried in their order; bit n of `reach` says that a sum of n is feasible.
    """
    reach, limit, steps = 1, (1 << (room + 1)) - 1, []
    for length in lengths:
        left, copies = min(counts[length], room // length), 1
        while left:
            copies = min(copies, left)
            more = (reach | reach << (length * copies)) & limit
            if more != reach:
                steps.append((length, copies, reach))
                reach = more
            left, copies = left - copies, copies * 2
        if reach >> room & 1:
            break
    chosen, total = [], reach.bit_length() - 1
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * copies
            total -= length * copies
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, Counter]]:
    """(repeats, lengths in the sequence) until every piece has its place."""
    left = {n: c for n, c in counts.items() if c}
    lengths, plan = sorted(left, reverse=True), []
    while lengths:
        longest = lengths[0]
        left[longest] -= 1
        room = capacity - longest
        chosen = Counter(fullest(left, [n for n in lengths if n <= room], room))
        left[longest] += 1
        chosen[longest] += 1
        repeats = min(left[n] // c for n, c in chosen.items())
        for n, c in chosen.items():
            left[n] -= repeats * c
        plan.append((repeats, chosen))
        lengths = [n for n in lengths if left[n]]
    return plan


def _intervals(plan: list[tuple[int, Counter]]) -> np.ndarray:
    """Which pieces of a length go where: (length, first rank, copies, first sequence, offset), sorted."""
    rows, taken, sequence = [], defaultdict(int), 0
    for repeats, chosen in plan:
        offset = 0
        for length, copies in sorted(chosen.items(), reverse=True):
            rows.append((length, taken[length], copies, sequence, offset))
            taken[length] += repeats * copies
            offset += length * copies
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


PIECES = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]


def token_pieces(docs: DataFrame, vocabulary_path: str, end_id: int, capacity: int) -> DataFrame:
    """Cut each document's ids, `end_id` last, into pieces of at most `capacity`.

    Adds the task that made the piece and its rank among the task's pieces of that length.
    """
    spark = docs.sparkSession
    small_batches(spark)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([*PIECES, ("task", pa.int64()), ("rank", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, task, seen = text_encoder(vocabulary.value), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task long, rank long"
    )


def pack_documents(docs: DataFrame, vocabulary_path: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Place every document in a sequence of at most `capacity` ids.

    Returns one row per piece: (doc_id, piece, start, length, ids_crc32,
    sequence_id, offset).  Only documents longer than a sequence are cut.  A null
    or empty text still holds its end id.  Rows that repeat a document are packed
    as often as they come; columns other than doc_id and text are not looked at.
    """
    pieces = materialize(token_pieces(docs, vocabulary_path, end_id, capacity))
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # at most `capacity` rows, one for each length
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = docs.sparkSession.sparkContext.broadcast(_intervals(plan_sequences(counts, capacity)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, copies, sequence, offset = plan.value.T
        keys = length << 48 | first
        for batch in batches:
            own, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            i = np.searchsorted(keys, own << 48 | rank, "right") - 1
            nth = rank - first[i]
            columns = [batch.column(name) for name, _ in PIECES]
            yield pa.record_batch(
                [*columns, pa.array(sequence[i] + nth // copies[i]), pa.array(offset[i] + nth % copies[i] * own)],
                [*(name for name, _ in PIECES), "sequence_id", "offset"],
            )

    return (
        pieces.join(before, ["task", "length"])
        .select(*(name for name, _ in PIECES), (F.col("before") + F.col("rank")).alias("rank"))
        .mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    )
