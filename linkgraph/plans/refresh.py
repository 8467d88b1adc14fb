"""The monthly refresh: stage, merge, derive and publish, one snapshot at a time.

Layout of a warehouse folder::

    <warehouse>/runs/<snapshot>-<id>/staged_page, /staged_pagelinks, /staged_categorylinks
                                    /quarantine_page   rejected staged page rows
                                    /page              page state (+ first_snapshot)
                                    /score_changes     scores that differ from the run before
                                    /pageoutdatedness
                                    /category_winners  of every category with a scored page
                                    /categoryoutdated
    <warehouse>/parts/<snapshot>-<id>/pagelinks        links the run added or led elsewhere
                                     /moved_titles     titles of the latter
                                     /categorylinks    memberships the run added
    <warehouse>/published                              run log, one row per published run

A refresh reads the rows of its own snapshot and what earlier refreshes stored, so the
landing tables may hold the newest dump only.  Nothing is deleted from production: the link
tables are made of the parts that a run names.  A link leads to the page that its latest part
gives; links whose title moved are written again by the part that noticed, and count no
longer in earlier parts.  Scores and winners are renewed where the snapshot touched them.

A run is written to folders of its own and becomes visible only when the run log names it.
Every publication appends the whole list of runs that belong together, in one file, so
readers see one publication or the one before, never a mixture.  With each run the log keeps
the count and a hash of the rows that had landed for its snapshot in each table.  Where rows
landed late, that snapshot and the later ones run again, and are published once, after the
last of them.  A refresh that fails or stops half way leaves the last publication readable
and is started over.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators import merge as M
from linkgraph.operators import outdatedness as O
from linkgraph.operators import staging as S
from linkgraph.operators import upkeep as U
from linkgraph.session import use_utc
from linkgraph.sources.folders import new_folder
from linkgraph.sources.tables import for_lookups, read_if_there, write_table, write_tables

RUN_LOG = "published"
RUN_LOG_SCHEMA = "publication string, published_at timestamp, snapshot date, run_path string, landed string, parts array<string>"
LINKS = "pl_from bigint, pl_namespace int, pl_title string, target_id bigint"
TITLES = "pl_namespace int, pl_title string"
MEMBERS = "cl_from bigint, cl_to string"
SCORES = "page_id bigint, page_behind bigint"
SCORE_CHANGES = "page_id bigint, old_page_behind bigint, new_page_behind bigint"
WINNERS = "category string, page_id bigint, page_behind bigint, size bigint"
STAGED = "staged_page", "staged_pagelinks", "staged_categorylinks", "quarantine_page"
PRODUCTION = "page", "pagelinks", "categorylinks", "pageoutdatedness", "categoryoutdated"


@dataclass(frozen=True)
class Run:
    snapshot: dt.date
    path: str
    landed: str = ""
    parts: tuple[str, ...] = ()


def publications(spark: SparkSession, warehouse: str) -> list[list[Run]]:
    """The runs of every publication in snapshot order, the newest publication last."""
    log = read_if_there(spark, f"{warehouse}/{RUN_LOG}", RUN_LOG_SCHEMA)
    found: dict[tuple, list[Run]] = {}
    for r in log.orderBy("published_at", "publication", "snapshot").collect():  # a few rows a month
        found.setdefault((r.published_at, r.publication), []).append(Run(r.snapshot, r.run_path, r.landed, tuple(r.parts)))
    return list(found.values())


def published_runs(spark: SparkSession, warehouse: str) -> list[Run]:
    """The runs of the newest publication in snapshot order (none before the first)."""
    return (publications(spark, warehouse) or [[]])[-1]


def publish(spark: SparkSession, warehouse: str, runs: list[Run]) -> None:
    """Make these runs the newest publication."""
    now, publication = dt.datetime.now(dt.timezone.utc), uuid.uuid4().hex
    rows = [(publication, now, r.snapshot, r.path, r.landed, list(r.parts)) for r in runs]
    spark.createDataFrame(rows, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{warehouse}/{RUN_LOG}")


def landed_rows(*tables: DataFrame) -> dict[dt.date, str]:
    """For each snapshot the count and a hash of its rows in each table."""
    found: dict[dt.date, dict[int, str]] = {}
    for i, table in enumerate(tables):
        per_snapshot = table.where("snapshot is not null").groupBy("snapshot").agg(
            F.count("*").alias("n"), F.sum(F.xxhash64(*sorted(table.columns)).cast("decimal(38,0)")).alias("hash")
        )
        for r in per_snapshot.collect():
            found.setdefault(r.snapshot, {})[i] = f"{r.n}:{r.hash}"
    return {s: " ".join(parts.get(i, "0") for i in range(len(tables))) for s, parts in found.items()}


def read_links(spark: SparkSession, parts: tuple[str, ...]) -> DataFrame:
    """Production links with the page each leads to, from the parts of a run."""
    rows = [spark.read.schema(LINKS).parquet(f"{p}/pagelinks") for p in parts]
    if len(rows) < 2:
        return rows[0] if rows else spark.createDataFrame([], LINKS)
    moved = [spark.read.schema(TITLES).parquet(f"{p}/moved_titles").withColumn("_moved", F.lit(i)) for i, p in enumerate(parts) if i]
    latest = reduce(DataFrame.union, moved).groupBy(*U.LINK_TITLE).agg(F.max("_moved").alias("_moved"))
    numbered = reduce(DataFrame.union, [r.withColumn("_part", F.lit(i)) for i, r in enumerate(rows)])
    current = numbered.join(latest, U.LINK_TITLE, "left").where("_moved is null or _part >= _moved")
    return current.select("pl_from", *U.LINK_TITLE, "target_id")


def read_members(spark: SparkSession, parts: tuple[str, ...]) -> DataFrame:
    """Production memberships, from the parts of a run."""
    if not parts:
        return spark.createDataFrame([], MEMBERS)
    return spark.read.schema(MEMBERS).parquet(*[f"{p}/categorylinks" for p in parts])


def read_run(spark: SparkSession, run: Run, table: str) -> DataFrame:
    """One production or derived table as a run left it."""
    if table == "pagelinks":
        return read_links(spark, run.parts).select(*S.LINK_KEY)
    if table == "categorylinks":
        return read_members(spark, run.parts)
    rows = spark.read.parquet(f"{run.path}/{table}")
    return rows.select(*M.PAGE_COLUMNS) if table == "page" else rows


def read_published(spark: SparkSession, warehouse: str, table: str, runs: list[Run] | None = None) -> DataFrame:
    """One production or derived table of the newest published run."""
    runs = runs if runs is not None else published_runs(spark, warehouse)
    if not runs:
        raise FileNotFoundError(f"no published run in {warehouse}")
    return read_run(spark, runs[-1], table)


def published_tables(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The production and derived tables of the newest publication by name, all of the same one.

    Lookups and ad-hoc SQL read these instead of merging anything.
    """
    runs = published_runs(spark, warehouse)
    return {name: read_published(spark, warehouse, name, runs) for name in PRODUCTION}


def score_changes(spark: SparkSession, warehouse: str) -> DataFrame:
    """DF[snapshot, page_id, old_page_behind, new_page_behind]: the scores that each published run changed."""
    out = spark.createDataFrame([], f"snapshot date, {SCORE_CHANGES}")
    for run in published_runs(spark, warehouse):
        rows = spark.read.schema(SCORE_CHANGES).parquet(f"{run.path}/score_changes")
        out = out.unionByName(rows.withColumn("snapshot", F.lit(run.snapshot)))
    return out


def stage_snapshot(wiki_page: DataFrame, wiki_pagelinks: DataFrame, wiki_categorylinks: DataFrame, snapshot: dt.date) -> dict[str, DataFrame]:
    """The staged tables of one snapshot by name, and its rejected page rows."""
    pages, links, members = (t.where(F.col("snapshot") == F.lit(snapshot)) for t in (wiki_page, wiki_pagelinks, wiki_categorylinks))
    return {
        "staged_page": S.stage_pages(pages),
        "staged_pagelinks": S.staged_link_rows(links).distinct(),
        "staged_categorylinks": S.staged_membership_rows(members).distinct(),
        "quarantine_page": S.conform_pages(pages),
    }


def added_rows(staged: DataFrame, known: DataFrame, page: DataFrame, key: list[str]) -> DataFrame:
    """Staged links or memberships that aren't `known` yet and whose source page exists.

    Most of a dump is known, so that goes first and few rows are moved to meet their pages.
    """
    new = staged.select(*key).join(known, key, "left_anti")
    return new.join(page.select(F.col("page_id").alias(key[0])), key[0], "left_semi").distinct()


def refresh_snapshot(
    spark: SparkSession,
    wiki_page: DataFrame,
    wiki_pagelinks: DataFrame,
    wiki_categorylinks: DataFrame,
    warehouse: str,
    snapshot: dt.date,
    n: int = 10,
) -> Run:
    """Apply one new snapshot on top of the published ones and publish the result.

    Only the snapshot's own rows of the tables are read.  A snapshot that is
    published already is left alone.  Raises
    :class:`~linkgraph.operators.merge.KeyViolation` without publishing when
    the merged page table would repeat a (namespace, title).
    """
    runs = published_runs(spark, warehouse)
    if done := [r for r in runs if r.snapshot == snapshot]:
        return done[0]
    if runs and runs[-1].snapshot > snapshot:
        raise ValueError(f"{snapshot} comes before published snapshots; monthly_refresh applies it in order")
    tables = wiki_page, wiki_pagelinks, wiki_categorylinks
    landed = landed_rows(*(t.where(F.col("snapshot") == F.lit(snapshot)) for t in tables)).get(snapshot, "")
    run = build_run(spark, stage_snapshot(*tables, snapshot), warehouse, runs, snapshot, landed, n)
    publish(spark, warehouse, [*runs, run])
    return run


def build_run(
    spark: SparkSession, staged: dict[str, DataFrame], warehouse: str, runs: list[Run], snapshot: dt.date, landed: str, n: int = 10
) -> Run:
    """Write the tables of one snapshot on top of the given earlier runs, without publishing them."""
    use_utc(spark)
    run, part = (new_folder(f"{warehouse}/{kind}", snapshot.isoformat()) for kind in ("runs", "parts"))
    before = runs[-1] if runs else None
    staged_pages, staged_links, staged_members, _ = write_tables({f"{run}/{name}": staged[name] for name in STAGED}).values()

    old_page = spark.read.parquet(f"{before.path}/page") if before else M.empty_state(spark)
    merged, _ = M.apply_snapshot(old_page, staged_pages.select(*M.PAGE_COLUMNS), snapshot)
    page = write_table(merged, f"{run}/page")
    M.check_state(page, snapshot)

    earlier = before.parts if before else ()
    links, members = read_links(spark, earlier), read_members(spark, earlier)
    new_links = added_rows(staged_links, links, page, S.LINK_KEY)
    new_members = for_lookups(added_rows(staged_members, members, page, S.MEMBERSHIP_KEY), "cl_to", "cl_from")
    parts = (*earlier, part)
    if before:
        new_members, changes = write_tables({
            f"{part}/categorylinks": new_members, f"{run}/page_changes": U.changed_pages(old_page, page)
        }).values()
        led_elsewhere = links.join(U.titles_that_moved(changes), U.LINK_TITLE, "left_semi").select(*S.LINK_KEY)
        _, renewed = write_tables({
            f"{part}/moved_titles": led_elsewhere.select(*U.LINK_TITLE).distinct(),
            f"{part}/pagelinks": U.link_targets(new_links.unionByName(led_elsewhere), page),
        }).values()
        links = read_links(spark, parts)
        sources = write_table(U.affected_sources(changes, links, renewed), f"{run}/affected_sources")
        old_scores = spark.read.schema(SCORES).parquet(f"{before.path}/pageoutdatedness")
        changed = write_table(U.changed_scores(page, links, old_scores, sources), f"{run}/score_changes")
        scores = write_table(U.updated_scores(old_scores, changed), f"{run}/pageoutdatedness")
        old_winners = spark.read.schema(WINNERS).parquet(f"{before.path}/category_winners")
        winners = U.updated_winners(old_winners, read_members(spark, parts), new_members, scores, changed)
    else:
        new_members, links, _ = write_tables({
            f"{part}/categorylinks": new_members, f"{part}/pagelinks": U.link_targets(new_links, page),
            f"{part}/moved_titles": spark.createDataFrame([], TITLES),
        }).values()
        times = page.select(F.col("page_id").alias("target_id"), F.col("page_touched").alias("target_touched"))
        scores = write_table(O.page_outdatedness(page, links.join(times, "target_id")), f"{run}/pageoutdatedness")
        first = scores.select("page_id", F.lit(None).cast("bigint").alias("old_page_behind"), F.col("page_behind").alias("new_page_behind"))
        write_table(first, f"{run}/score_changes")
        winners = O.category_winners(new_members, scores)
    winners = write_table(winners, f"{run}/category_winners")
    write_table(O.rank_winners(winners, page, n), f"{run}/categoryoutdated")
    return Run(snapshot, run, landed, parts)


def monthly_refresh(
    spark: SparkSession,
    wiki_page: DataFrame,
    wiki_pagelinks: DataFrame,
    wiki_categorylinks: DataFrame,
    warehouse: str,
    snapshots: list[dt.date] | None = None,
) -> list[Run]:
    """Bring the warehouse up to date with the landed tables, snapshot by snapshot.

    Published snapshots whose rows are no longer landed stay as they are.  Rows
    belong to their snapshot however late they land, in any of the three tables:
    the first snapshot whose rows differ from what its run was made of, and
    every later one, are refreshed in order on top of the runs before them, the
    later ones from their own staged rows if those are no longer landed.
    `snapshots` limits what is taken from the landed tables.
    """
    tables = wiki_page, wiki_pagelinks, wiki_categorylinks
    landed = landed_rows(*tables)
    history = publications(spark, warehouse)
    published = history[-1] if history else []
    applied = {r.snapshot: r.landed for runs in history for r in runs}
    changed = {s for s in (landed if snapshots is None else snapshots) if applied.get(s) != landed.get(s, "")}
    if not changed:
        return published
    start = min(changed)
    if min(applied, default=start) < start <= min((r.snapshot for r in published), default=start):
        start = min(applied)  # the runs to build on have been removed, so everything runs again
    runs, known = [r for r in published if r.snapshot < start], {r.snapshot: r for r in published}
    due = sorted(s for s in applied.keys() | changed if s >= start)
    if gone := [s for s in due if s not in landed and s not in known]:
        raise ValueError(f"rows landed late for {min(changed)}, but {gone[0]} is neither landed nor stored any more")
    for snapshot in due:
        if snapshot in changed or snapshot not in known:
            staged, rows = stage_snapshot(*tables, snapshot), landed.get(snapshot, "")
        else:
            staged = {name: spark.read.parquet(f"{known[snapshot].path}/{name}") for name in STAGED}
            rows = known[snapshot].landed
        runs.append(build_run(spark, staged, warehouse, runs, snapshot, rows))
        if not published or snapshot >= published[-1].snapshot:
            publish(spark, warehouse, runs)
    return runs
