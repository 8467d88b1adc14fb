"""End to end from raw dump text: parse, load into empty tables and rank, per wiki.

Every wiki's dumps are independent: ids and titles resolve only within their
own wiki and snapshot.  Rather than looping over wikis, the wiki and snapshot
are carried as extra key columns through every join and aggregation, so all
wikis are processed by the same distributed plan.  A wiki whose page table
would repeat a (namespace, title) is left out of the results and reported.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions.time import parse_touched
from linkgraph.operators import outdatedness as O
from linkgraph.operators import staging as S
from linkgraph.session import materialize, use_utc
from linkgraph.sources import dump as D
from linkgraph.sources.tables import write_table

SCOPE = ["wiki", "snapshot"]


def parse_dumps(dump_lines: DataFrame) -> DataFrame:
    """Parsed INSERT lines of all dumps, computed once."""
    return materialize(D.parse_insert_lines(dump_lines))


def stage_dump_pages(page_rows: DataFrame) -> DataFrame:
    """One valid row per wiki, snapshot and page id: the latest touch time, then the greatest title and namespace."""
    valid = page_rows.where(S.page_is_valid())
    best = F.max(F.struct(parse_touched("page_touched").alias("t"), "page_title", "page_namespace")).alias("_w")
    return valid.groupBy(*SCOPE, "page_id").agg(best).select(
        *SCOPE,
        "page_id",
        F.col("_w.page_namespace").alias("page_namespace"),
        F.col("_w.page_title").alias("page_title"),
        F.col("_w.t").alias("page_touched"),
    )


def load_dump_snapshot(page_rows: DataFrame, link_rows: DataFrame, member_rows: DataFrame) -> dict[str, DataFrame]:
    """Production tables of each (wiki, snapshot), loaded into empty tables as one snapshot.

    Returns page, pagelinks, categorylinks, the failed scopes and the
    quarantined page rows.
    """
    page = materialize(stage_dump_pages(page_rows))
    failed = (
        page.groupBy(*SCOPE, "page_namespace", "page_title")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .groupBy(*SCOPE)
        .agg(F.count(F.lit(1)).alias("repeated_titles"))
    )
    page_ok = page.join(failed, SCOPE, "left_anti")
    ids = page_ok.select(*SCOPE, "page_id")
    links = (
        link_rows.where(S.link_is_valid())
        .join(ids.withColumnRenamed("page_id", "pl_from"), [*SCOPE, "pl_from"], "left_semi")
        .select(*SCOPE, *S.LINK_KEY)
        .distinct()
    )
    members = (
        member_rows.where(S.membership_is_valid())
        .join(ids.withColumnRenamed("page_id", "cl_from"), [*SCOPE, "cl_from"], "left_semi")
        .select(*SCOPE, *S.MEMBERSHIP_KEY)
        .distinct()
    )
    rejected = page_rows.withColumn("reason", S.page_rejection_reason()).where(F.col("reason").isNotNull())
    return {
        "page": page_ok,
        "pagelinks": links,
        "categorylinks": members,
        "failed": failed,
        "quarantine_page": rejected,
    }


def rank_dump_snapshot(tables: dict[str, DataFrame], n: int = 10) -> tuple[DataFrame, DataFrame]:
    """(pageoutdatedness, categoryoutdated) per (wiki, snapshot)."""
    scores = O.page_outdatedness(tables["page"], tables["pagelinks"], scope=SCOPE)
    ranking = O.category_outdated_per_scope(tables["page"], tables["categorylinks"], scores, SCOPE, n=n)
    return scores, ranking


def refresh_from_dump_text(spark: SparkSession, dump_lines: DataFrame, out_dir: str, n: int = 10) -> DataFrame:
    """Parse every dump, write staged, quarantine and production tables per wiki, and return the ranking.

    Output folders below ``out_dir`` are partitioned by wiki (and snapshot).
    """
    use_utc(spark)
    rows = {t: write_table(D.tuple_rows(dump_lines, t), f"{out_dir}/staged_{t}", "wiki") for t in D.DUMP_COLUMNS}
    write_table(reduce(DataFrame.union, map(D.quarantine, rows.values())), f"{out_dir}/quarantine_lines")
    staged = {t: D.accepted_rows(r) for t, r in rows.items()}
    tables = load_dump_snapshot(staged["page"], staged["pagelinks"], staged["categorylinks"])
    written = {name: write_table(tables[name], f"{out_dir}/{name}", "wiki") for name in tables}
    scores, ranking = rank_dump_snapshot(written, n=n)
    write_table(scores, f"{out_dir}/pageoutdatedness", "wiki")
    return write_table(ranking, f"{out_dir}/categoryoutdated", "wiki").select(
        "wiki", "snapshot", "category", "page_id", "page_namespace", "page_title", "page_outdatedness"
    )
