"""Streaming over the request log: lookup answers and hourly counts.

The log arrives in logged-at order and is written at least once; copies of a
request are identical rows.  Copies are dropped with
``dropDuplicatesWithinWatermark``, whose state is bounded by the watermark
instead of growing with every request id ever seen.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgraph.operators.api import ANSWER_COLUMNS, LOOKUP_ENDPOINT
from linkgraph.session import use_utc
from linkgraph.sources.tables import read_if_there
from linkgraph.streaming.sources import run_available

LATENESS = "73 hours"  # log rows may land up to three days after arrival
COUNT = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("n_requests", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def stream_lookup_answers(spark: SparkSession, requests: DataFrame, ranking: DataFrame, out_dir: str) -> DataFrame:
    """Answer each streamed lookup once against the published ranking; returns the answers written."""
    use_utc(spark)
    once = requests.withWatermark("logged_at", LATENESS).dropDuplicatesWithinWatermark(["request_id"])
    lookups = once.where((F.col("endpoint") == LOOKUP_ENDPOINT) & F.col("category").isNotNull())
    answers = F.broadcast(ranking.select("category", *ANSWER_COLUMNS, F.lit(True).alias("_hit")))
    out = lookups.join(answers, "category", "left").select(
        "request_id", "received_at", "category", F.coalesce("_hit", F.lit(False)).alias("found"), *ANSWER_COLUMNS
    )
    query = (
        out.writeStream.format("parquet")
        .option("path", f"{out_dir}/answers")
        .option("checkpointLocation", f"{out_dir}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.read.schema(out.schema).parquet(f"{out_dir}/answers")


def stream_request_counts(spark: SparkSession, requests: DataFrame, out_dir: str) -> DataFrame:
    """Hourly request counts per endpoint; late rows still update their hour.

    Each micro-batch appends the updated counts with its batch id; the
    newest count of an (hour, endpoint) is its value.
    """
    use_utc(spark)
    once = requests.withWatermark("received_at", LATENESS).dropDuplicatesWithinWatermark(["request_id"])
    counts = once.groupBy(F.window("received_at", "1 hour").alias("w"), "endpoint").agg(
        F.count(F.lit(1)).alias("n_requests")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("w.start").alias("hour"), "endpoint", "n_requests")
        rows.write.mode("overwrite").parquet(f"{out_dir}/counts/batch_id={batch_id}")

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{out_dir}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    events = spark.read.schema(COUNT).parquet(f"{out_dir}/counts")
    newest = Window.partitionBy("hour", "endpoint").orderBy(F.col("batch_id").desc())
    return (
        events.withColumn("_r", F.row_number().over(newest))
        .where(F.col("_r") == 1)
        .select("hour", "endpoint", "n_requests")
    )


ANSWER = (
    "request_id long, received_at timestamp, category string, snapshot date, found boolean, "
    "page_id long, page_namespace int, page_title string, page_outdatedness long"
)


def stream_answers_as_published(
    spark: SparkSession, deliveries: DataFrame, snapshots: list[date], rankings: DataFrame, out_dir: str
) -> DataFrame:
    """Answer each lookup once, from the ranking that was in force when it arrived.

    ``deliveries`` streams in order of ``logged_at`` and can hold a request several
    times, days apart.  ``rankings`` holds the stored ranking of each of the
    ``snapshots``, a few rows a month; one without rows is in force all the same.
    A snapshot's ranking holds from 01:00 UTC of the following day.  Deliveries logged
    over three days after arrival go to ``<out_dir>/set_aside`` and are never answered.

    A batch looks up earlier answers only as far back as its own requests arrived,
    and writes to folders named after it, so that a replay changes nothing.
    """
    use_utc(spark)
    stored = F.broadcast(rankings.select("snapshot", "category", *ANSWER_COLUMNS, F.lit(True).alias("_hit")))
    published = F.array(*map(F.lit, snapshots)).cast("array<date>")
    newest = F.date_sub(F.to_date(F.col("received_at") - F.expr("INTERVAL 1 HOUR")), 1)
    late = F.col("logged_at") > F.col("received_at") + F.expr("INTERVAL 72 HOURS")
    request = ["request_id", "received_at"]

    def answer(batch: DataFrame, batch_id: int) -> None:
        batch.where(late).write.mode("overwrite").parquet(f"{out_dir}/set_aside/batch_id={batch_id}")
        first = batch.where(~late).groupBy(*request).agg(F.min(F.struct("logged_at", "category"))["category"].alias("category"))
        since = batch.where(~late).agg(F.to_date(F.min("received_at"))).first()[0]
        given = read_if_there(spark, f"{out_dir}/answers", f"{ANSWER}, batch_id long, received_on date").where(
            (F.col("batch_id") < batch_id) & (F.col("received_on") >= F.lit(since))
        )
        new = first.join(given.select(*request), request, "left_anti").withColumn(
            "snapshot", F.array_max(F.filter(published, lambda s: s <= newest))
        )
        new.join(stored, ["snapshot", "category"], "left").select(
            *request, "category", "snapshot", F.coalesce("_hit", F.lit(False)).alias("found"), *ANSWER_COLUMNS,
            F.to_date("received_at").alias("received_on"),
        ).write.mode("overwrite").partitionBy("received_on").parquet(f"{out_dir}/answers/batch_id={batch_id}")

    query = (
        deliveries.writeStream.foreachBatch(answer)
        .option("checkpointLocation", f"{out_dir}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    answers = read_if_there(spark, f"{out_dir}/answers", f"{ANSWER}, batch_id long, received_on date")
    return answers.drop("batch_id", "received_on")
