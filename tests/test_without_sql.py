"""Reports without reference SQL, checked against exact or brute-force versions."""

from __future__ import annotations

import json
import math
import unicodedata
from collections import defaultdict

import pytest
from compare import spark_rows
from pyspark.sql import functions as F
from linkgraph.operators import outdatedness as O
from linkgraph.plans import dump_refresh, jobs
from linkgraph.plans.warehouse import Warehouse
from linkgraph.sources import dump as D


@pytest.fixture(scope="module")
def wh01(spark, sf01):
    return Warehouse.from_dir(spark, sf01)


def test_approx_category_sizes_within_bounds(spark, sf01, wh01):
    exact = {r.category: r.size for r in O.category_sizes(wh01.categorylinks).collect()}
    est = {r.category: r.est_size for r in jobs.approx_category_sizes(spark, sf01).collect()}
    assert set(est) == set(exact)
    good = sum(abs(est[c] - exact[c]) <= 0.05 * exact[c] + 1 for c in exact)
    assert good >= 0.95 * len(exact)


def test_approx_distinct_targets_within_bounds(spark, sf01, wh01):
    exact = wh01.pagelinks.select("pl_namespace", "pl_title").distinct().count()
    est = jobs.approx_distinct_link_targets(spark, sf01).first().est_targets
    assert abs(est - exact) <= 0.02 * exact


def test_approx_quantiles_within_rank_bounds(spark, sf01, wh01):
    values = sorted(r.page_behind for r in wh01.outdatedness.collect())
    n = len(values)
    for r in jobs.approx_outdatedness_quantiles(spark, sf01).collect():
        positions = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert positions and min(abs(p - math.ceil(r.q * n)) for p in positions) <= 0.01 * n


def test_approx_top_targets_against_exact_counts(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/wiki_pagelinks.parquet").where("pl_title IS NOT NULL")
    total = raw.count()
    exact = {(r.pl_namespace, r.pl_title): r["count"] for r in raw.groupBy("pl_namespace", "pl_title").count().collect()}
    est = {(r.pl_namespace, r.pl_title): r.est_count for r in jobs.approx_top_link_targets(spark, sf01).collect()}
    assert len(est) <= 100
    for key, count in exact.items():
        if count > 0.01 * total:
            assert key in est
    for key, value in est.items():
        assert abs(value - exact[key]) <= 0.001 * total


def test_title_variant_groups_brute_force(spark, sf01, wh01):
    groups = defaultdict(list)
    for r in wh01.page.collect():
        folded = unicodedata.normalize("NFC", r.page_title).replace(" ", "_").strip("_").lower()
        groups[(r.page_namespace, folded)].append(r.page_id)
    expected = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {(r.page_namespace, r.folded_title): list(r.page_ids) for r in jobs.title_variant_groups(spark, sf01).collect()}
    assert got == expected


def test_exports_parse_back(spark, sf01, wh01):
    ranking = {r.category: r.asDict() for r in wh01.ranking.collect()}
    for r in jobs.export_ranking_json(spark, sf01).collect():
        assert json.loads(r.json) == ranking[r.category]
    pages = {r.page_id: r for r in wh01.page.collect()}
    for r in jobs.export_pages_json(spark, sf01).limit(500).collect():
        doc = json.loads(r.json)
        p = pages[r.page_id]
        assert list(doc) == ["page_id", "page_namespace", "page_title", "page_touched"]
        assert (doc["page_namespace"], doc["page_title"]) == (p.page_namespace, p.page_title)
        assert doc["page_touched"] == p.page_touched.strftime("%Y-%m-%dT%H:%M:%S")


def test_dump_refresh_equals_a_single_snapshot_merge(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/dump_lines.parquet")
    parsed = D.parse_insert_lines(lines)
    ranking = dump_refresh.refresh_from_dump_text(spark, lines, f"{spark.sparkContext.getCheckpointDir()}/dumps")
    for wiki in [r.wiki for r in ranking.select("wiki").distinct().collect()]:
        page = D.staged_rows(parsed, "page").where(F.col("wiki") == wiki).withColumn(
            "loaded_at", F.lit(None).cast("timestamp")
        )
        links = D.staged_rows(parsed, "pagelinks").where(F.col("wiki") == wiki)
        members = D.staged_rows(parsed, "categorylinks").where(F.col("wiki") == wiki)
        wh = Warehouse(spark, page, links, members)
        expected = wh.ranking
        got = ranking.where(F.col("wiki") == wiki).drop("wiki", "snapshot")
        assert spark_rows(got) == spark_rows(expected)


def _dump(wiki, table, columns, tuples):
    f = f"{wiki}-20230801-{table}.sql.gz"
    lines = [f"CREATE TABLE `{table}` ("] + [f"  `{c}` int," for c in columns] + [") ENGINE=InnoDB;"]
    lines.append(f"INSERT INTO `{table}` VALUES " + ",".join(tuples) + ";")
    return [(f, i + 1, line) for i, line in enumerate(lines)]


def test_dump_refresh_keeps_wikis_apart_and_refuses_repeated_titles(spark):
    import tempfile

    # Made-up dumps of three wikis sharing ids and titles.
    page_cols = ["page_id", "page_namespace", "page_title", "page_touched"]
    rows = []
    rows += _dump("aawiki", "page", page_cols, ["(1,0,'A','20230801000500')", "(2,0,'B','20230801000000')"])
    rows += _dump("aawiki", "pagelinks", ["pl_from", "pl_namespace", "pl_title"], ["(1,0,'B')"])
    rows += _dump("aawiki", "categorylinks", ["cl_from", "cl_to"], ["(1,'Cat')"])
    rows += _dump("bbwiki", "page", page_cols, ["(1,0,'A','20230801000000')", "(2,0,'B','20230801000900')"])
    rows += _dump("bbwiki", "pagelinks", ["pl_from", "pl_namespace", "pl_title"], ["(2,0,'A')"])
    rows += _dump("bbwiki", "categorylinks", ["cl_from", "cl_to"], ["(2,'Cat')"])
    rows += _dump("ccwiki", "page", page_cols, ["(1,0,'A','20230801000500')", "(2,0,'A','20230801000000')"])
    rows += _dump("ccwiki", "pagelinks", ["pl_from", "pl_namespace", "pl_title"], ["(1,0,'A')"])
    rows += _dump("ccwiki", "categorylinks", ["cl_from", "cl_to"], ["(1,'Cat')"])
    lines = spark.createDataFrame(rows, "dump_file string, line_no bigint, line string")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/dumps"
    ranking = dump_refresh.refresh_from_dump_text(spark, lines, out)
    got = sorted((r.wiki, r.category, r.page_id, r.page_outdatedness) for r in ranking.collect())
    assert got == [("aawiki", "Cat", 1, 300), ("bbwiki", "Cat", 2, 540)]
    failed = [r.wiki for r in spark.read.parquet(f"{out}/failed").collect()]
    assert failed == ["ccwiki"]
