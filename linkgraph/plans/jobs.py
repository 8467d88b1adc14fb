"""Named jobs and reports over one data folder.

Every function here takes ``(spark, data_dir)`` — the folder holding the landed
tables as ``<name>.parquet`` — and returns a DataFrame.  Jobs that depend on
the merged production state share one :class:`~linkgraph.plans.warehouse.Warehouse`
per session and input, so a batch of reports merges the snapshots once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions.time import parse_touched
from linkgraph.operators import api as A
from linkgraph.operators import approx as X
from linkgraph.operators import graph as G
from linkgraph.operators import history as H
from linkgraph.operators import importance as I
from linkgraph.operators import linkstats as L
from linkgraph.operators import outdatedness as O
from linkgraph.operators import repairs as R
from linkgraph.operators import staging as S
from linkgraph.operators import suggestions as P
from linkgraph.plans import maintenance, refresh
from linkgraph.plans.warehouse import Warehouse, distinct_snapshots, warehouse_for
from linkgraph.session import scratch_path, use_utc
from linkgraph.sources import dump as D
from linkgraph.sources.dump_export import tuple_texts, write_dump
from linkgraph.sources.tables import (
    API_REQUESTS,
    DUMP_LINES,
    LOOKUP_DELIVERIES,
    NAMESPACES,
    WIKI_CATEGORYLINKS,
    WIKI_PAGE,
    WIKI_PAGELINKS,
    read_table,
    write_table,
)

DEFAULT_LOOKUP_CATEGORY = "Articles_with_unverified_claims"


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


# --- staging ----------------------------------------------------------------


def _written(spark, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write a job's table to a fresh folder below the shared checkpoint folder and read it back."""
    return write_table(df, scratch_path(spark, name), partition_by)


def conform_pages(spark, data_dir):
    """Staged page rows that break the production schema, written as the quarantine table."""
    return _written(spark, S.conform_pages(_raw(spark, data_dir, WIKI_PAGE)), "quarantine_page")


def parse_touched_times(spark, data_dir):
    """Every distinct staged touch time read as UTC, null where it is not a real time."""
    rows = _raw(spark, data_dir, WIKI_PAGE).select(
        F.col("page_id").cast("bigint"), "snapshot", "page_touched"
    ).distinct()
    return rows.withColumn("touched_at", parse_touched("page_touched"))


def page_key_violations(spark, data_dir):
    return S.page_key_violations(_raw(spark, data_dir, WIKI_PAGE))


def future_touched_pages(spark, data_dir):
    return H.future_touched_pages(_raw(spark, data_dir, WIKI_PAGE))


def staged_page_snapshots(spark, data_dir):
    """One validated row per snapshot and page id, written as one staging table per snapshot.

    Rejected rows go to the quarantine table of the same warehouse.
    """
    wh = warehouse_for(spark, data_dir)
    wh.quarantine
    return wh.staged_pages.select(
        "snapshot", "page_id", "page_namespace", "page_title", F.col("page_touched").alias("touched_at")
    )


# --- merge ------------------------------------------------------------------


def merged_pages(spark, data_dir):
    return warehouse_for(spark, data_dir).page


def merged_pagelinks(spark, data_dir):
    return warehouse_for(spark, data_dir).pagelinks


def merged_categorylinks(spark, data_dir):
    return warehouse_for(spark, data_dir).categorylinks


def orphan_pagelinks(spark, data_dir):
    wh = warehouse_for(spark, data_dir)
    return wh.link_classes.where(~F.col("kept")).select("snapshot", *S.LINK_KEY)


def orphan_categorylinks(spark, data_dir):
    wh = warehouse_for(spark, data_dir)
    return wh.membership_classes.where(~F.col("kept")).select("snapshot", *S.MEMBERSHIP_KEY)


def orphan_sources(spark, data_dir):
    wh = warehouse_for(spark, data_dir)
    return H.orphan_source_summary(wh.link_classes, wh.membership_classes, wh.page)


def load_audit(spark, data_dir):
    wh = warehouse_for(spark, data_dir)
    return H.load_audit(
        wh.wiki_page, wh.page_merge,
        wh.wiki_pagelinks, wh.link_classes, wh.pagelinks_history,
        wh.wiki_categorylinks, wh.membership_classes, wh.categorylinks_history,
        wh.all_snapshots, S.link_is_valid(), S.membership_is_valid(),
    )


def page_changes(spark, data_dir):
    return H.page_changes(warehouse_for(spark, data_dir).page_merge)


def renamed_pages(spark, data_dir):
    return H.renamed_pages(warehouse_for(spark, data_dir).page_merge)


def id_title_conflicts(spark, data_dir):
    return H.id_title_conflicts(warehouse_for(spark, data_dir).page_merge)


def link_changes(spark, data_dir):
    """Per dump and source page: links added and dropped against the previous dump."""
    raw = _raw(spark, data_dir, WIKI_PAGELINKS).where(F.col("pl_title").isNotNull()).select(
        "snapshot", F.col("pl_from").cast("bigint"), F.col("pl_namespace").cast("int"), "pl_title"
    )
    snaps = sorted({r.snapshot for r in raw.select("snapshot").distinct().collect()})
    return H.dump_set_changes(raw, S.LINK_KEY, ["pl_from"], snaps)


def membership_changes(spark, data_dir):
    """Per dump and category: members added and dropped against the previous dump."""
    raw = _raw(spark, data_dir, WIKI_CATEGORYLINKS).select(
        "snapshot", F.col("cl_from").cast("bigint"), "cl_to"
    )
    snaps = sorted({r.snapshot for r in raw.select("snapshot").distinct().collect()})
    return H.dump_set_changes(raw, S.MEMBERSHIP_KEY, ["cl_to"], snaps).withColumnRenamed("cl_to", "category")


# --- scores and rankings ----------------------------------------------------


def page_outdatedness(spark, data_dir):
    return warehouse_for(spark, data_dir).outdatedness


def page_outdatedness_target_newer(spark, data_dir):
    return warehouse_for(spark, data_dir).outdatedness_target_newer


def category_outdated(spark, data_dir):
    """Flagship: the most outdated page of each of the ten largest scored categories."""
    return warehouse_for(spark, data_dir).ranking


def category_outdated_all(spark, data_dir):
    wh = warehouse_for(spark, data_dir)
    return O.category_outdated(wh.page, wh.categorylinks, wh.outdatedness, n=None, with_size=True)


def clean_rebuild_comparison(spark, data_dir):
    """Each category's winner as published, and as it would be if only the latest dump were loaded."""
    raw = [_raw(spark, data_dir, t) for t in (WIKI_PAGE, WIKI_PAGELINKS, WIKI_CATEGORYLINKS)]
    latest = raw[0].agg(F.max("snapshot")).first()[0]
    clean = Warehouse(spark, *(t.where(F.col("snapshot") == F.lit(latest)) for t in raw))
    rebuilt = O.category_outdated(clean.page, clean.categorylinks, clean.outdatedness, n=None, with_size=True)

    def named(ranking, prefix):
        return ranking.select(
            "category", F.col("page_id").alias(f"{prefix}_page_id"),
            F.col("page_outdatedness").alias(f"{prefix}_outdatedness"), F.col("category_size").alias(f"{prefix}_size"),
        )

    both = named(category_outdated_all(spark, data_dir), "published").join(named(rebuilt, "rebuilt"), "category", "full")
    same = F.coalesce(F.col("published_page_id") == F.col("rebuilt_page_id"), F.lit(False))
    return both.withColumn("same_winner", same)


def category_outdated_ties(spark, data_dir):
    wh = warehouse_for(spark, data_dir)
    return O.category_outdated(wh.page, wh.categorylinks, wh.outdatedness, n=10, ties="all")


def category_outdated_target_newer(spark, data_dir):
    wh = warehouse_for(spark, data_dir)
    return O.category_outdated(wh.page, wh.categorylinks, wh.outdatedness_target_newer, n=10)


def outdatedness_by_snapshot(spark, data_dir):
    """Page outdatedness as it stood after each snapshot."""
    return warehouse_for(spark, data_dir).score_history


def category_winner_history(spark, data_dir):
    """The flagship ranking as it stood after each snapshot."""
    return warehouse_for(spark, data_dir).ranking_history


def link_gaps(spark, data_dir):
    wh = warehouse_for(spark, data_dir)
    return O.link_gaps(wh.page, wh.resolved_links)


def rank_in_category(spark, data_dir):
    wh = warehouse_for(spark, data_dir)
    return O.rank_in_category(wh.categorylinks, wh.outdatedness)


def category_sizes(spark, data_dir):
    return O.category_sizes(warehouse_for(spark, data_dir).categorylinks)


def largest_categories(spark, data_dir):
    return O.largest_categories(warehouse_for(spark, data_dir).categorylinks, n=10)


def most_outdated_pages(spark, data_dir):
    wh = warehouse_for(spark, data_dir)
    return O.most_outdated_pages(wh.page, wh.outdatedness, k=100)


def outdatedness_by_namespace(spark, data_dir):
    wh = warehouse_for(spark, data_dir)
    return O.outdatedness_by_namespace(wh.page, wh.outdatedness)


def outdatedness_evidence(spark, data_dir):
    wh = warehouse_for(spark, data_dir)
    return O.outdatedness_evidence(wh.page, wh.resolved_links)


def category_members(spark, data_dir, category: str = DEFAULT_LOOKUP_CATEGORY):
    wh = warehouse_for(spark, data_dir)
    return O.category_members(wh.page, wh.categorylinks, wh.outdatedness, category)


# --- link graph reports -----------------------------------------------------


def wanted_pages(spark, data_dir):
    wh = warehouse_for(spark, data_dir)
    return L.wanted_pages(wh.page, wh.pagelinks)


def page_in_degree(spark, data_dir):
    wh = warehouse_for(spark, data_dir)
    return L.page_in_degree(wh.page, wh.pagelinks)


def page_out_degree(spark, data_dir):
    wh = warehouse_for(spark, data_dir)
    return L.page_out_degree(wh.page, wh.resolved_links)


def self_links(spark, data_dir):
    wh = warehouse_for(spark, data_dir)
    return L.self_links(wh.page, wh.pagelinks)


def unreferenced_pages(spark, data_dir):
    wh = warehouse_for(spark, data_dir)
    return L.unreferenced_pages(wh.page, wh.pagelinks)


def link_target_skew(spark, data_dir):
    """The most linked targets and their share of all merged links."""
    return L.link_target_skew(warehouse_for(spark, data_dir).pagelinks)


def cross_namespace_links(spark, data_dir):
    wh = warehouse_for(spark, data_dir)
    return L.cross_namespace_links(wh.page, wh.resolved_links, _raw(spark, data_dir, NAMESPACES))


def title_variant_groups(spark, data_dir):
    """Titles that differ only by case, spaces, outer blanks or Unicode form."""
    from linkgraph.functions.text import fold_title

    page = warehouse_for(spark, data_dir).page
    folded = page.select("page_id", "page_namespace", fold_title("page_title").alias("folded_title"))
    return (
        folded.groupBy("page_namespace", "folded_title")
        .agg(F.count(F.lit(1)).alias("n_pages"), F.array_sort(F.collect_list("page_id")).alias("page_ids"))
        .where(F.col("n_pages") >= 2)
    )


def page_importance(spark, data_dir):
    """Every page's weight by the links leading to it, beside its outdatedness."""
    wh = warehouse_for(spark, data_dir)
    ranks = I.page_importance(wh.page, wh.resolved_links.where("target_id is not null"))
    return ranks.join(wh.outdatedness, "page_id", "left").select("page_id", "n_links", "rank", "page_behind")


def dangling_link_repairs(spark, data_dir):
    """The page that each dangling link target most likely means."""
    wh = warehouse_for(spark, data_dir)
    return R.dangling_link_repairs(wh.page_merge, wh.page, wh.pagelinks)


# --- category graph -----------------------------------------------------------


def _edges(spark, data_dir):
    wh = warehouse_for(spark, data_dir)
    return G.category_edges(wh.page, wh.categorylinks)


def category_ancestors(spark, data_dir):
    return G.category_ancestors(_edges(spark, data_dir))


def category_depth(spark, data_dir):
    return G.distance_to(_edges(spark, data_dir), G.ROOT_CATEGORY)


def category_cycles(spark, data_dir):
    return G.category_cycles(G.category_ancestors(G.cyclic_part(_edges(spark, data_dir))))


def deep_category_sizes(spark, data_dir):
    wh = warehouse_for(spark, data_dir)
    ancestors = G.category_ancestors(G.category_edges(wh.page, wh.categorylinks))
    return G.deep_category_sizes(wh.categorylinks, ancestors, O.category_sizes(wh.categorylinks))


# --- approximate --------------------------------------------------------------


def approx_category_sizes(spark, data_dir):
    return X.approx_category_sizes(_raw(spark, data_dir, WIKI_CATEGORYLINKS), warehouse_for(spark, data_dir).page_first)


def approx_outdatedness_quantiles(spark, data_dir):
    return X.approx_quantiles(warehouse_for(spark, data_dir).outdatedness, "page_behind")


def approx_top_link_targets(spark, data_dir):
    return X.approx_top_targets(_raw(spark, data_dir, WIKI_PAGELINKS))


def approx_distinct_link_targets(spark, data_dir):
    return X.approx_distinct_targets(_raw(spark, data_dir, WIKI_PAGELINKS), warehouse_for(spark, data_dir).page_first)


# --- serving ------------------------------------------------------------------


def _requests(spark, data_dir):
    return A.dedup_requests(_raw(spark, data_dir, API_REQUESTS))


def api_request_dedup(spark, data_dir):
    """The request log with one row per request id, written as the deduplicated log."""
    return _written(spark, _requests(spark, data_dir), "requests")


def api_request_volume(spark, data_dir):
    return A.request_volume(_requests(spark, data_dir))


def lookup_category(spark, data_dir, category: str = DEFAULT_LOOKUP_CATEGORY):
    return A.lookup_category(warehouse_for(spark, data_dir).ranking, category)


def lookup_category_requests(spark, data_dir):
    return A.answer_lookups(_requests(spark, data_dir), warehouse_for(spark, data_dir).ranking)


def popular_lookups(spark, data_dir):
    return A.popular_lookups(lookup_category_requests(spark, data_dir), k=20)


def lookup_hit_rate_daily(spark, data_dir):
    return A.hit_rate_daily(lookup_category_requests(spark, data_dir))


def missed_lookup_causes(spark, data_dir):
    wh = warehouse_for(spark, data_dir)
    return P.missed_lookup_causes(lookup_category_requests(spark, data_dir), wh.categorylinks, wh.outdatedness, wh.ranking)


def category_suggestions(spark, data_dir):
    wh = warehouse_for(spark, data_dir)
    return P.category_suggestions(wh.page, wh.resolved_links, wh.categorylinks)


def export_sql_dump(spark, data_dir):
    """Write the production and derived tables as SQL dump files and return what their tuples say."""
    wh, folder = warehouse_for(spark, data_dir), scratch_path(spark, "sql-dumps")
    tables = {"page": wh.page, "pagelinks": wh.pagelinks, "categorylinks": wh.categorylinks,
              "pageoutdatedness": wh.outdatedness, "categoryoutdated": wh.ranking}
    for name, rows in tables.items():
        write_dump(rows, folder, "wiki", wh.all_snapshots[-1], name)
    texts = [tuple_texts(rows).select(F.lit(name).alias("table_name"), "tuple_text") for name, rows in tables.items()]
    return reduce(DataFrame.union, texts)


def export_ranking_json(spark, data_dir):
    return A.export_ranking_json(warehouse_for(spark, data_dir).ranking)


def export_pages_json(spark, data_dir):
    return A.export_pages_json(warehouse_for(spark, data_dir).page)


def validate_sql_requests(spark, data_dir):
    """Each logged ad-hoc SQL request, accepted or rejected with a reason."""
    return A.validate_sql_requests(_requests(spark, data_dir))


def run_sql_requests(spark, data_dir):
    """Each accepted ad-hoc SELECT run over the five production tables, rows as JSON."""
    wh = warehouse_for(spark, data_dir)
    tables = {
        "page": wh.page,
        "pagelinks": wh.pagelinks,
        "categorylinks": wh.categorylinks,
        "pageoutdatedness": wh.outdatedness,
        "categoryoutdated": wh.ranking,
    }
    return A.run_sql_requests(spark, validate_sql_requests(spark, data_dir), tables)


# --- dumps and end-to-end jobs ----------------------------------------------


def _parse_dump(spark, data_dir, table: str) -> DataFrame:
    rows = _written(spark, D.tuple_rows(_raw(spark, data_dir, DUMP_LINES), table), f"staged_{table}")
    _written(spark, D.quarantine(rows), "quarantine_lines")
    return D.accepted_rows(rows)


def parse_page_dump(spark, data_dir):
    """Typed staging rows, one per tuple of the page dumps; rejected lines are quarantined."""
    return _parse_dump(spark, data_dir, "page")


def parse_pagelinks_dump(spark, data_dir):
    """Typed staging rows, one per tuple of the page-link dumps; rejected lines are quarantined."""
    return _parse_dump(spark, data_dir, "pagelinks")


def parse_categorylinks_dump(spark, data_dir):
    """Typed staging rows, one per tuple of the category-link dumps; rejected lines are quarantined."""
    return _parse_dump(spark, data_dir, "categorylinks")


def dump_line_quarantine(spark, data_dir):
    """INSERT lines of all dumps that cannot be parsed, with the reason."""
    return D.quarantine(D.parse_insert_lines(_raw(spark, data_dir, DUMP_LINES)))


def refresh_from_dump_text(spark, data_dir):
    """Per wiki: parse its dumps, load empty production tables and publish its ranking."""
    from linkgraph.plans import dump_refresh

    out = scratch_path(spark, "dump-refresh")
    return dump_refresh.refresh_from_dump_text(spark, _raw(spark, data_dir, DUMP_LINES), out)


def _landed(spark, data_dir):
    return [_raw(spark, data_dir, name) for name in (WIKI_PAGE, WIKI_PAGELINKS, WIKI_CATEGORYLINKS)]


def monthly_refresh(spark, data_dir):
    """Refresh every landed snapshot in date order into a new warehouse and return the published ranking."""
    warehouse = scratch_path(spark, "warehouse")
    runs = refresh.monthly_refresh(spark, *_landed(spark, data_dir), warehouse)
    return refresh.read_published(spark, warehouse, "categoryoutdated", runs)


def refresh_from_new_dump(spark, data_dir):
    """Refresh a new warehouse with one dump after the other, each alone in staging, and return every changed score."""
    warehouse, tables = scratch_path(spark, "warehouse"), _landed(spark, data_dir)
    for snapshot in distinct_snapshots(*tables):
        refresh.refresh_snapshot(spark, *tables, warehouse, snapshot)
    return refresh.score_changes(spark, warehouse)


def maintained_warehouse(spark, data_dir):
    """Refresh a new warehouse with every landed snapshot, keep its two newest runs and count what they hold."""
    warehouse = scratch_path(spark, "warehouse")
    refresh.monthly_refresh(spark, *_landed(spark, data_dir), warehouse)
    maintenance.maintain_warehouse(spark, warehouse, keep=2)
    return maintenance.table_sizes(spark, warehouse)


# --- streaming -----------------------------------------------------------------


def _streamed(spark, data_dir, *names):
    from linkgraph.streaming import refresh as R
    from linkgraph.streaming.sources import stream_table

    tables = {n: stream_table(spark, data_dir, n) for n in names}
    rows = R.as_rows(tables.get(WIKI_PAGE), tables.get(WIKI_PAGELINKS), tables.get(WIKI_CATEGORYLINKS))
    return R.run_streaming_refresh(spark, rows, scratch_path(spark, "stream-refresh")).check_titles()


def stream_merge_pages(spark, data_dir):
    """The production page table kept current from the streamed page rows."""
    return _streamed(spark, data_dir, WIKI_PAGE).page()


def stream_merge_links(spark, data_dir):
    """Production links and memberships kept current from streamed link rows."""
    return _streamed(spark, data_dir, WIKI_PAGE, WIKI_PAGELINKS, WIKI_CATEGORYLINKS).links()


def stream_category_sizes(spark, data_dir):
    """Running member counts per category from streamed memberships."""
    from linkgraph.streaming import refresh as R

    return _streamed(spark, data_dir, WIKI_PAGE, WIKI_CATEGORYLINKS).latest_output("category_sizes", R.SIZES)


def stream_page_outdatedness(spark, data_dir):
    """Page outdatedness kept current from streamed page and link rows."""
    from linkgraph.streaming import refresh as R

    return _streamed(spark, data_dir, WIKI_PAGE, WIKI_PAGELINKS).latest_output("page_outdatedness", R.SCORES)


def stream_lookup_answers(spark, data_dir):
    """Category lookups answered as the request log streams in."""
    from linkgraph.streaming import requests as Q
    from linkgraph.streaming.sources import stream_table

    ranking = warehouse_for(spark, data_dir).ranking
    return Q.stream_lookup_answers(
        spark, stream_table(spark, data_dir, API_REQUESTS), ranking, scratch_path(spark, "stream-lookups")
    )


def stream_answers_as_published(spark, data_dir):
    """Lookups answered once, from the stored ranking in force when they arrived, however often they are delivered."""
    from linkgraph.streaming import requests as Q
    from linkgraph.streaming.sources import stream_table

    wh = warehouse_for(spark, data_dir)
    return Q.stream_answers_as_published(
        spark, stream_table(spark, data_dir, LOOKUP_DELIVERIES), wh.page_merge.snapshots, wh.ranking_history,
        scratch_path(spark, "stream-answers"),
    )


def stream_request_counts(spark, data_dir):
    """Hourly request counts per endpoint from the streamed request log."""
    from linkgraph.streaming import requests as Q
    from linkgraph.streaming.sources import stream_table

    return Q.stream_request_counts(spark, stream_table(spark, data_dir, API_REQUESTS), scratch_path(spark, "stream-counts"))


def stream_dump_ingest(spark, data_dir):
    """Dump lines parsed as they arrive, with tuples parsed per INSERT line."""
    from linkgraph.streaming import dumps as Z
    from linkgraph.streaming.sources import stream_table

    return Z.stream_dump_ingest(spark, stream_table(spark, data_dir, DUMP_LINES), scratch_path(spark, "stream-dumps"))
