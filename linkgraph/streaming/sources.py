"""Streaming sources over the landed tables and a runner for finite streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkgraph.sources.tables import table_path


def _glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    The file source treats a plain path as the base folder of a partitioned
    table, which fails when a table is a single file; a glob avoids that and
    still matches a folder of files.
    """
    return path[:-1] + "[" + path[-1] + "]"


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a landed table as a stream of the files that land in it."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_glob(path))


def stream_files(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every Parquet file landing in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``trigger(availableNow=True)`` and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
