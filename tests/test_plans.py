"""Plan checks: the flagship stays on the JVM, has no cartesian product and uses a top-k."""

from __future__ import annotations

from linkgraph.operators import outdatedness as O
from linkgraph.plans.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, sf001):
    wh = Warehouse.from_dir(spark, sf001)
    ranking = O.category_outdated(wh.page, wh.categorylinks, wh.outdatedness, n=10)
    ranking.collect()
    plan = _plan(ranking)
    assert "TakeOrderedAndProject" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_scores_plan_has_no_python(spark, sf001):
    wh = Warehouse.from_dir(spark, sf001)
    scores = O.page_outdatedness(wh.page, wh.pagelinks)
    scores.collect()
    plan = _plan(scores)
    assert "Python" not in plan
    assert "CartesianProduct" not in plan


def test_scan_pushes_the_lookup_filter(spark, sf001):
    from pyspark.sql import functions as F

    df = spark.read.parquet(f"{sf001}/wiki_categorylinks.parquet").where(F.col("cl_to") == "Mid").select("cl_from")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(cl_to), EqualTo(cl_to,Mid)]" in plan


def test_dump_text_is_not_shuffled(spark, sf001):
    from linkgraph.sources import dump as D

    parsed = D.parse_insert_lines(spark.read.parquet(f"{sf001}/dump_lines.parquet"))
    plan = _plan(parsed)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_only_the_wanted_tables_dumps_are_parsed(spark, sf001):
    from linkgraph.sources import dump as D

    rows = D.tuple_rows(spark.read.parquet(f"{sf001}/dump_lines.parquet"), "page")
    plan = _plan(rows)
    assert "hashpartitioning" not in plan
    lines = plan.splitlines()
    parsing = [i for i, line in enumerate(lines) if "regexp_extract_all" in line]
    chosen = [i for i, line in enumerate(lines) if "Filter (" in line and "= page)" in line]
    assert parsing and chosen and max(parsing) < max(chosen)


def test_reports_read_resolved_links_without_a_title_join(spark, sf001):
    from linkgraph.operators import linkstats as L

    wh = Warehouse.from_dir(spark, sf001)
    assert "Join" not in _plan(L.page_out_degree(wh.page, wh.resolved_links))
    assert _plan(O.page_outdatedness(wh.page, wh.resolved_links)).count("Join") == 1


def test_per_wiki_top_n_limits_before_the_shuffle(spark, sf001):
    from linkgraph.plans import dump_refresh
    from linkgraph.sources import dump as D

    lines = spark.read.parquet(f"{sf001}/dump_lines.parquet")
    parsed = D.parse_insert_lines(lines)
    tables = dump_refresh.load_dump_snapshot(
        D.staged_rows(parsed, "page"), D.staged_rows(parsed, "pagelinks"), D.staged_rows(parsed, "categorylinks")
    )
    _, ranking = dump_refresh.rank_dump_snapshot(tables)
    plan = ranking._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_merge_step_and_dump_parser_stay_on_the_jvm(spark, sf001):
    from pyspark.sql import functions as F

    from linkgraph.operators import merge as M
    from linkgraph.operators import staging as S
    from linkgraph.sources import dump as D

    page = spark.read.parquet(f"{sf001}/wiki_page.parquet")
    staged = S.stage_pages(page)
    first = staged.where(F.col("snapshot") == F.lit(staged.agg(F.min("snapshot")).first()[0]))
    state, _ = M.apply_snapshot(M.empty_state(spark), first.select(*M.PAGE_COLUMNS), "2026-10-01")
    parsed = D.staged_rows(D.parse_insert_lines(spark.read.parquet(f"{sf001}/dump_lines.parquet")), "pagelinks")
    for df in (state, parsed):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_upserting_pages_takes_one_join_and_one_window(spark):
    from linkgraph.operators import merge as M

    staged = spark.range(9).selectExpr("id AS page_id", "0 AS page_namespace", "string(id) AS page_title", "current_timestamp() AS page_touched")
    state, _ = M.apply_snapshot(staged.selectExpr("*", "current_date() AS first_snapshot"), staged, "2026-10-01")
    plan = state._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and plan.count("Window [") == 1


def test_rounds_of_importance_leave_links_where_they_are(spark):
    from linkgraph.operators.importance import links_by_source

    links = links_by_source(spark.createDataFrame([(1, 2), (1, 2), (2, 2), (3, 1)], "pl_from long, target_id long"))
    assert links.count() == 2
    ranks = spark.range(5).withColumnRenamed("id", "page_id").hint("merge")
    plan = links.join(ranks, "page_id")._jdf.queryExecution().executedPlan().toString()
    outside = [line for line in plan.splitlines() if "Exchange" in line and "ENSURE_REQUIREMENTS" in line]
    links.unpersist()
    assert len(outside) == 1


def test_landed_links_are_dealt_out_once_to_judge_and_merge_them(spark):
    from linkgraph.operators import merge as M

    staged = spark.sql("SELECT date(d) AS snapshot, pl_from, 0 AS pl_namespace, 'A' AS pl_title FROM VALUES "
                       "('2026-10-01', 1L), ('2026-11-01', 1L), ('2026-12-01', 1L), ('2026-12-01', 1L), ('2026-12-01', 2L) AS t(d, pl_from)")
    pages = spark.sql("SELECT 1L AS page_id, date('2026-11-01') AS first_snapshot")
    merged = M.merged_set(M.classify_by_source(staged, pages, "pl_from"), ["pl_from", "pl_namespace", "pl_title"])
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [(r.pl_from, str(r.first_kept)) for r in merged.collect()] == [(1, "2026-11-01")]


def test_known_links_are_dropped_before_new_ones_meet_their_pages(spark):
    from linkgraph.plans.refresh import added_rows

    staged = spark.createDataFrame([(1, "A"), (1, "B"), (1, "B"), (2, "B"), (3, "C")], "cl_from long, cl_to string")
    new = added_rows(staged, staged.where("cl_to = 'A'"), spark.range(1, 3).withColumnRenamed("id", "page_id"), ["cl_from", "cl_to"])
    plan = new._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftSemi") < plan.index("LeftAnti")
    assert sorted(map(tuple, new.collect())) == [(1, "B"), (2, "B")]
