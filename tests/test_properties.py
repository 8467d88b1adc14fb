"""Properties: skew-safe operators equal their plain forms, merges are idempotent,
kept and orphan rows partition the input, and results ignore partitioning."""

from __future__ import annotations

import random

from compare import spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F
from linkgraph.operators import merge as M
from linkgraph.operators import skew
from linkgraph.operators import staging as S
from linkgraph.operators.outdatedness import resolve_links
from linkgraph.plans.warehouse import Warehouse


def _skewed(spark, n=4000, seed=7):
    """Made-up groups: one group holds a third of the rows, scores repeat."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else f"g{rnd.randrange(60)}"
        rows.append((g, i, rnd.randrange(40) if g == "hot" else rnd.randrange(500)))
    return spark.createDataFrame(rows, "category string, page_id bigint, page_behind bigint")


def test_dense_rank_matches_window(spark):
    df = _skewed(spark)
    ours = skew.dense_rank_desc(df, "category", "page_behind", "page_id", num_partitions=7)
    w = Window.partitionBy("category").orderBy(F.col("page_behind").desc())
    plain = df.withColumn("rnk", F.dense_rank().over(w))
    assert spark_rows(ours) == spark_rows(plain)


def test_best_per_group_matches_window(spark):
    df = _skewed(spark)
    ours = skew.best_per_group(df, ["category"], "page_behind", "page_id")
    w = Window.partitionBy("category").orderBy(F.col("page_behind").desc(), "page_id")
    plain = df.withColumn("rn", F.row_number().over(w)).where("rn = 1").select("category", "page_behind", "page_id")
    assert spark_rows(ours) == spark_rows(plain)


def test_joins_on_a_hot_key_are_split(spark):
    """With thresholds that fit the few rows here, the hot key's rows go to several tasks and none is lost."""
    small = {
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    page = spark.range(600).selectExpr("id page_id", "0 page_namespace", "concat('T', id) page_title", "timestamp'2026-01-01' page_touched")
    links = spark.range(0, 60000, 1, 12).selectExpr("id pl_from", "0 pl_namespace", "if(id % 3 = 0, 'T7', concat('T', id % 900)) pl_title")
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        for how, n in (("inner", 20000 + sum(i % 3 > 0 and i % 900 < 600 for i in range(60000))), ("left", 60000)):
            joined = resolve_links(links, page, how)
            assert len(joined.collect()) == n
            assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_reapplying_a_snapshot_changes_nothing(spark, sf001):
    page = spark.read.parquet(f"{sf001}/wiki_page.parquet")
    wh = Warehouse.from_dir(spark, sf001)
    final = wh.page_merge.final
    last = wh.page_snapshots[-1]
    staged = S.stage_pages(page).where(F.col("snapshot") == F.lit(last)).select(*M.PAGE_COLUMNS)
    again, _ = M.apply_snapshot(final, staged, last)
    assert spark_rows(again) == spark_rows(final)


def test_kept_and_orphans_partition_staged_links(spark, sf001):
    wh = Warehouse.from_dir(spark, sf001)
    staged = S.staged_link_rows(wh.wiki_pagelinks).distinct()
    kept = wh.link_classes.where("kept").drop("kept")
    orphans = wh.link_classes.where("NOT kept").drop("kept")
    assert spark_rows(kept.unionByName(orphans)) == spark_rows(staged)
    assert kept.join(orphans, list(kept.columns), "inner").count() == 0


def test_results_ignore_partitioning(spark, sf001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            wh = Warehouse.from_dir(spark, sf001)
            results.append((spark_rows(wh.outdatedness), spark_rows(wh.ranking)))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_production_keys_stay_unique(spark, sf01):
    wh = Warehouse.from_dir(spark, sf01)
    assert M.key_violations(wh.page, ["page_id"]).count() == 0
    assert M.key_violations(wh.page, ["page_namespace", "page_title"]).count() == 0
    assert M.key_violations(wh.pagelinks, S.LINK_KEY).count() == 0
    assert M.key_violations(wh.categorylinks, S.MEMBERSHIP_KEY).count() == 0
    assert M.key_violations(wh.outdatedness, ["page_id"]).count() == 0
    assert M.key_violations(wh.ranking, ["category"]).count() == 0


def test_shared_warehouse_follows_its_input_files(spark, sf001):
    import shutil
    import tempfile

    from linkgraph.plans.warehouse import clear_cache, warehouse_for

    clear_cache()
    assert warehouse_for(spark, sf001) is warehouse_for(spark, sf001)
    copy = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("wiki_page", "wiki_pagelinks", "wiki_categorylinks"):
        shutil.copy(f"{sf001}/{name}.parquet", f"{copy}/{name}.parquet")
    first = warehouse_for(spark, copy)
    shutil.copy(f"{sf001}/wiki_page.parquet", f"{copy}/extra-page-file.parquet")
    assert warehouse_for(spark, copy) is first
    clear_cache()
    assert warehouse_for(spark, copy) is not first
