"""Helpers for Python code that runs inside tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

from linkgraph.functions.shipping import ship_by_value

ship_by_value(__name__)

#: Rows handed to Python at a time.  Texts can be very long, so a batch is kept small.
BATCH_ROWS = 256


def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> None:
    """Bound the memory of Python tasks over long texts by the rows of one Arrow batch."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def joined_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows of small batches in batches of about `size` bytes, so that memory stays bounded for long texts too."""
    held, waiting = [], 0
    for batch in batches:
        held.append(batch)
        waiting += batch.nbytes
        if waiting >= size:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, waiting = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def worker_state(name: str, make):
    """An object that outlives a task in a reused Python worker.

    Modules shipped by value are rebuilt for every task, and their globals with
    them; what should be built once per worker is kept in a module of its own.
    """
    holder = sys.modules.setdefault("linkgraph_worker_state", types.ModuleType("linkgraph_worker_state"))
    if not hasattr(holder, name):
        setattr(holder, name, make())
    return getattr(holder, name)
