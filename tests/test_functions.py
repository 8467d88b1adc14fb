"""Scalars: touch-time parsing, zone-independent gaps, ISO rendering, title folding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from linkgraph.functions import fold_title, iso_timestamp, parse_touched, seconds_between, touched_is_valid


def test_parse_touched_reads_utc(spark):
    df = spark.createDataFrame([("20230801120000",)], "t string")
    assert df.select(parse_touched("t").alias("x")).first().x == dt.datetime(2023, 8, 1, 12, 0, 0)


def test_parse_touched_rejects_unreal_times(spark):
    bad = ["00000000000000", "20230231000000", "2023080112", "20231301000000", "2026-11-03 10:00:00", None]
    df = spark.createDataFrame([(b,) for b in bad], "t string")
    rows = df.select(parse_touched("t").alias("x"), touched_is_valid("t").alias("ok")).collect()
    assert all(r.x is None for r in rows)
    assert not any(r.ok for r in rows)


def test_gap_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("20230312013000", "20230312023000")], "a string, b string")
        gap = df.select(seconds_between(parse_touched("a"), parse_touched("b")).alias("g")).first().g
        assert gap == 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_iso_timestamp_adds_fraction_only_when_present(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2023, 8, 1, 0, 5, 0),), (dt.datetime(2023, 8, 1, 0, 5, 0, 250000),)], "t timestamp"
    )
    got = [r.s for r in df.select(iso_timestamp("t").alias("s")).collect()]
    assert got == ["2023-08-01T00:05:00", "2023-08-01T00:05:00.250000"]


def test_fold_title(spark):
    # Made-up titles: a decomposed e-acute, a spaced variant, padding and case.
    titles = ["Cafe\u0301 au_lait", "_Café_Au_Lait_", "CAFÉ AU LAIT", "Other"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    folded = [r.f for r in df.select(fold_title(F.col("t")).alias("f")).collect()]
    assert folded[:3] == ["café_au_lait"] * 3
    assert folded[3] == "other"


def test_lookups_skip_files(spark, tmp_path):
    from linkgraph.sources.tables import for_lookups

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        members = spark.range(4000).selectExpr("id cl_from", "concat('C', id % 40) cl_to")
        for_lookups(members, "cl_to", "cl_from").write.parquet(str(tmp_path / "members"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = spark.read.parquet(str(tmp_path / "members")).selectExpr("cl_to", "_metadata.file_name f").distinct()
    assert files.select("f").distinct().count() > 4
    assert files.where("cl_to = 'C7'").count() <= 2
