"""Streaming jobs over several micro-batches equal their batch results, also across a restart."""

from __future__ import annotations

import tempfile
from datetime import date, datetime

import pytest
from compare import spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F
from linkgraph.operators.merge import KeyViolation
from linkgraph.plans import jobs
from linkgraph.plans.warehouse import Warehouse
from linkgraph.streaming import dumps as Z
from linkgraph.streaming import refresh as R
from linkgraph.streaming import requests as Q
from linkgraph.streaming.sources import stream_files


def _land_in_chunks(df, order_col, chunks, folder):
    """Write ``df`` as ``chunks`` files in ``order_col`` order, one sub-folder per file."""
    ranked = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(order_col)))
    for i in range(1, chunks + 1):
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(f"{folder}/part={i:03d}")


def test_refresh_stream_with_late_rows_and_restart(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    page = spark.read.parquet(f"{sf001}/wiki_page.parquet")
    links = spark.read.parquet(f"{sf001}/wiki_pagelinks.parquet")
    members = spark.read.parquet(f"{sf001}/wiki_categorylinks.parquet")
    # Pages land in loaded-at order, so late rows of an older snapshot come after newer ones;
    # links land in snapshot order, some before the pages they need.
    _land_in_chunks(page, "loaded_at", 4, f"{root}/all_page")
    _land_in_chunks(links, "snapshot", 3, f"{root}/all_links")
    _land_in_chunks(members, "snapshot", 3, f"{root}/all_members")

    def landed(name, parts):
        src = spark.read.parquet(f"{root}/all_{name}")
        keep = src.where(F.col("part").isin(parts)).drop("part")
        keep.write.mode("append").parquet(f"{root}/in_{name}/batch={'_'.join(map(str, parts))}")

    def run():
        rows = R.as_rows(
            stream_files(spark, f"{root}/in_page", page.schema, 1),
            stream_files(spark, f"{root}/in_links", links.schema, 1),
            stream_files(spark, f"{root}/in_members", members.schema, 1),
        )
        return R.run_streaming_refresh(spark, rows, f"{root}/state")

    # First run sees part of the files; the restarted run resumes from the stream checkpoint.
    landed("page", [1, 2])
    landed("links", [1])
    landed("members", [1])
    run()
    landed("page", [3, 4])
    landed("links", [2, 3])
    landed("members", [2, 3])
    refresh = run()

    wh = Warehouse.from_dir(spark, sf001)
    assert spark_rows(refresh.page()) == spark_rows(wh.page)
    assert refresh.title_repeats().count() == 0
    expected_links = wh.pagelinks.select(
        F.lit("page").alias("link_kind"), F.col("pl_from").alias("src"),
        F.col("pl_namespace").alias("namespace"), F.col("pl_title").alias("target"),
    ).unionByName(
        wh.categorylinks.select(
            F.lit("category").alias("link_kind"), F.col("cl_from").alias("src"),
            F.lit(None).cast("int").alias("namespace"), F.col("cl_to").alias("target"),
        )
    )
    assert spark_rows(refresh.links()) == spark_rows(expected_links)
    assert spark_rows(refresh.latest_output("page_outdatedness", R.SCORES)) == spark_rows(wh.outdatedness)
    sizes = wh.categorylinks.groupBy(F.col("cl_to").alias("category")).agg(F.count(F.lit(1)).alias("size"))
    assert spark_rows(refresh.latest_output("category_sizes", R.SIZES)) == spark_rows(sizes)


def test_dump_stream_waits_for_headers(spark, sf001):
    from linkgraph.sources import dump as D

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = spark.read.parquet(f"{sf001}/dump_lines.parquet")
    # INSERT lines land first, their headers later.
    _land_in_chunks(lines, F.col("line").startswith("INSERT").cast("int").desc(), 3, f"{root}/lines")
    report = Z.stream_dump_ingest(spark, stream_files(spark, f"{root}/lines", lines.schema, 1), f"{root}/out")
    assert spark_rows(report) == spark_rows(D.dump_line_report(D.parse_insert_lines(lines)))


def test_dump_lines_wait_until_their_header_lands(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "dump_file string, line_no bigint, line string"
    # Made-up dump text: the INSERT line lands first, its header in a later batch.
    insert = [("w-20230801-pagelinks.sql.gz", 9, "INSERT INTO `pagelinks` VALUES (1,0,'A',0),(2,0,'B',0);")]
    header = [
        ("w-20230801-pagelinks.sql.gz", 1, "CREATE TABLE `pagelinks` ("),
        ("w-20230801-pagelinks.sql.gz", 2, "  `pl_from` int(8) unsigned NOT NULL DEFAULT 0,"),
        ("w-20230801-pagelinks.sql.gz", 3, "  `pl_namespace` int(11) NOT NULL DEFAULT 0,"),
        ("w-20230801-pagelinks.sql.gz", 4, "  `pl_title` varbinary(255) NOT NULL DEFAULT '',"),
        ("w-20230801-pagelinks.sql.gz", 5, "  `pl_from_namespace` int(11) NOT NULL DEFAULT 0"),
        ("w-20230801-pagelinks.sql.gz", 6, ") ENGINE=InnoDB DEFAULT CHARSET=binary;"),
    ]
    spark.createDataFrame(insert, schema).coalesce(1).write.parquet(f"{root}/lines/part=1")
    lines_schema = spark.read.parquet(f"{root}/lines").drop("part").schema
    first = Z.stream_dump_ingest(spark, stream_files(spark, f"{root}/lines", lines_schema, 1), f"{root}/out")
    assert first.count() == 0
    # The header's middle lines come last.
    spark.createDataFrame([header[0], header[5]], schema).coalesce(1).write.parquet(f"{root}/lines/part=2")
    part = Z.stream_dump_ingest(spark, stream_files(spark, f"{root}/lines", lines_schema, 1), f"{root}/out")
    assert part.count() == 0
    spark.createDataFrame(header[1:5], schema).coalesce(1).write.parquet(f"{root}/lines/part=3")
    report = Z.stream_dump_ingest(spark, stream_files(spark, f"{root}/lines", lines_schema, 1), f"{root}/out")
    assert [(r.line_no, r.n_tuples, r.reason) for r in report.collect()] == [(9, 2, None)]


def test_page_stream_refuses_repeated_titles_like_the_merge(spark, odd):
    with pytest.raises(KeyViolation):
        jobs.merged_pages(spark, odd)
    with pytest.raises(KeyViolation):
        jobs.stream_merge_pages(spark, odd)


def test_lookups_are_answered_once_from_the_ranking_in_force(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    at = datetime.fromisoformat
    october, november = date(2026, 10, 1), date(2026, 11, 1)
    # Made-up rankings and requests.
    rankings = spark.createDataFrame(
        [(october, "Birds", 1, 0, "Wren", 50), (november, "Birds", 2, 0, "Crow", 70)],
        "snapshot date, category string, page_id long, page_namespace int, page_title string, page_outdatedness long",
    )
    batches = [
        [
            (1, at("2026-10-02 00:59:59"), at("2026-10-02 01:00:00"), "Birds"),  # before the first ranking
            (2, at("2026-10-02 01:00:00"), at("2026-10-02 01:00:01"), "Birds"),
            (2, at("2026-10-02 01:00:00"), at("2026-10-02 01:00:01"), "Birds"),
            (3, at("2026-11-02 00:59:59"), at("2026-11-02 01:00:00"), "Birds"),
            (4, at("2026-11-02 01:00:00"), at("2026-11-02 01:00:00"), "birds"),
        ],
        [
            (3, at("2026-11-02 00:59:59"), at("2026-11-03 09:00:00"), "Birds"),  # delivered again
            (5, at("2026-11-02 02:00:00"), at("2026-11-05 02:00:00"), "Birds"),  # three days exactly
            (6, at("2026-11-02 02:00:00"), at("2026-11-05 02:00:01"), "Birds"),  # too late
        ],
    ]
    schema = "request_id long, received_at timestamp, logged_at timestamp, category string"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/log/part={i}")
        log = stream_files(spark, f"{root}/log", spark.createDataFrame([], schema).schema, 1)
        answers = Q.stream_answers_as_published(spark, log, [october, november], rankings, f"{root}/out")
    found = sorted((r.request_id, r.snapshot, r.found, r.page_title) for r in answers.collect())
    assert found == [
        (1, None, False, None), (2, october, True, "Wren"), (3, october, True, "Wren"),
        (4, november, False, None), (5, november, True, "Crow"),
    ]
    assert [r.request_id for r in spark.read.parquet(f"{root}/out/set_aside").collect()] == [6]


def test_kept_links_are_dealt_out_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events = spark.createDataFrame(
        [(date(2024, 1, 1), 1, 0, "A", True, 0), (date(2024, 2, 1), 1, 0, "A", True, 0),
         (date(2024, 1, 1), 2, 0, "B", True, 0), (date(2024, 1, 1), 2, 0, "B", False, 1)], R.EVENT)
    events.write.partitionBy("batch_id").parquet(f"{root}/verdicts/pagelinks")
    kept = R.StreamingRefresh(spark, root).kept("pagelinks")
    assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert [tuple(r) for r in kept.collect()] == [(1, 0, "A")]
