"""Parsing dump files line by line as they land.

Lines of a file may be spread over micro-batches, and a file's ``CREATE TABLE``
header governs its INSERT lines whichever batch they arrive in.  Each batch keeps
its header lines (a few dozen per file) and parses its own INSERT lines together
with those still pending, as far as every line of their file's header has landed;
the others stay pending for the next batch.  Outputs are written per batch id, so a
replayed batch overwrites its own partial output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgraph.session import materialize, scratch_path, use_utc
from linkgraph.sources import dump as D
from linkgraph.sources.tables import read_if_there, write_table
from linkgraph.streaming.sources import run_available

LINE = T.StructType(
    [
        T.StructField("dump_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
REPORT = T.StructType(
    [
        T.StructField("dump_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("n_tuples", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)


def complete_headers(lines: DataFrame) -> DataFrame:
    """DF[dump_file]: the files of which every line from CREATE TABLE to its closing parenthesis is there."""
    begin = lines.where(F.col("line").startswith("CREATE TABLE")).groupBy("dump_file").agg(F.min("line_no").alias("_from"))
    block = lines.join(begin, "dump_file").where(F.col("line_no") >= F.col("_from"))
    end = block.where(F.col("line").startswith(")")).groupBy("dump_file").agg(F.min("line_no").alias("_to"))
    there = block.join(end, "dump_file").where(F.col("line_no") <= F.col("_to"))
    return there.groupBy("dump_file", "_from", "_to").agg(F.count_distinct("line_no").alias("_n")).where(
        "_n = _to - _from + 1"
    ).select("dump_file")


class StreamingDumpIngest:
    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.out_dir}/{name}/batch_id={batch_id}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        use_utc(self.spark)
        is_insert = F.col("line").startswith("INSERT INTO")
        lines = batch.select("dump_file", "line_no", "line")
        self._write(lines.where(~is_insert), "headers", batch_id)
        headers = read_if_there(self.spark, f"{self.out_dir}/headers", LINE).where(F.col("batch_id") <= batch_id).drop("batch_id")
        complete = write_table(complete_headers(headers), scratch_path(self.spark, "complete-headers"))
        waiting = read_if_there(self.spark, f"{self.out_dir}/pending/batch_id={batch_id - 1}", lines.schema)
        inserts = lines.where(is_insert).unionByName(waiting)
        self._write(inserts.join(complete, "dump_file", "left_anti"), "pending", batch_id)
        ready = inserts.unionByName(headers).join(complete, "dump_file", "left_semi")
        parsed = materialize(D.parse_insert_lines(ready))
        self._write(D.dump_line_report(parsed), "report", batch_id)
        self._write(D.quarantine(parsed), "quarantine", batch_id)
        for table in D.DUMP_COLUMNS:
            self._write(D.staged_rows(parsed, table), f"staged_{table}", batch_id)

    def report(self) -> DataFrame:
        return read_if_there(self.spark, f"{self.out_dir}/report", REPORT).select(*REPORT.fieldNames())


def stream_dump_ingest(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Run a finite stream of dump lines to completion; returns one report row per parsed INSERT line."""
    ingest = StreamingDumpIngest(spark, out_dir)
    query = (
        lines.writeStream.foreachBatch(ingest.process)
        .option("checkpointLocation", f"{out_dir}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return ingest.report()
