"""Readers for the landed input tables.

Each raw table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Readers
select only the columns a job needs so that Parquet column pruning applies; the
optimizer pushes later filters into the scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

WIKI_PAGE = "wiki_page"
WIKI_PAGELINKS = "wiki_pagelinks"
WIKI_CATEGORYLINKS = "wiki_categorylinks"
DUMP_LINES = "dump_lines"
API_REQUESTS = "api_requests"
LOOKUP_DELIVERIES = "lookup_deliveries"
NAMESPACES = "namespaces"

RAW_TABLES = (WIKI_PAGE, WIKI_PAGELINKS, WIKI_CATEGORYLINKS, DUMP_LINES, API_REQUESTS, NAMESPACES)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table."""
    return spark.read.parquet(table_path(data_dir, name))


def for_lookups(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` dealt out so that each file holds a range of ``columns``, and a lookup by the first skips most files.

    A column in which one value is very common needs a second one, to be spread over files.
    """
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return it read back with the same schema (also when empty)."""
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write several tables, by path, at the same time: small ones needn't wait for each other's last task."""
    with ThreadPoolExecutor(max(1, len(tables))) as pool:
        return dict(zip(tables, pool.map(write_table, tables.values(), tables.keys())))


def read_if_there(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table that may not have been written yet; then it is empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
