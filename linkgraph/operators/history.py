"""What each monthly refresh changed.

These reports compare consecutive states or consecutive dumps.  Because nothing
is ever deleted from production, the state after snapshot ``s`` is exactly the
pages (and links) that first entered at or before ``s``; sizes per snapshot are
therefore a running sum over the first-entry snapshot, with no per-snapshot
copies of the tables.  Dump-to-dump differences use one full outer join of each
dump's set with the previous dump's set relabelled to the following snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.functions.time import epoch_seconds, utc_day_start
from linkgraph.operators.merge import PageMerge
from linkgraph.operators.staging import page_is_valid, valid_page_rows


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def page_changes(merge: PageMerge) -> DataFrame:
    """Per snapshot and page of the resulting state: inserted, renamed, touched, unchanged or absent."""
    frames = []
    for i, step in enumerate(merge.steps):
        before = merge.state_before(i).select(
            "page_id",
            F.col("page_namespace").alias("_ns"),
            F.col("page_title").alias("_title"),
            F.col("page_touched").alias("_touched"),
        )
        staged = step.staged.select("page_id", F.lit(True).alias("_staged"))
        rows = step.state.join(before, "page_id", "left").join(staged, "page_id", "left")
        change = (
            F.when(F.col("_ns").isNull(), "inserted")
            .when((F.col("_ns") != F.col("page_namespace")) | (F.col("_title") != F.col("page_title")), "renamed")
            .when(F.col("_touched") != F.col("page_touched"), "touched")
            .when(F.col("_staged").isNotNull(), "unchanged")
            .otherwise("absent")
        )
        frames.append(rows.select(F.lit(step.snapshot).cast("date").alias("snapshot"), "page_id", change.alias("change")))
    return _union_all(frames)


def renamed_pages(merge: PageMerge) -> DataFrame:
    """Every rename a refresh applied, with old and new namespace and title."""
    frames = []
    for i, step in enumerate(merge.steps):
        before = merge.state_before(i).select(
            "page_id", F.col("page_namespace").alias("old_namespace"), F.col("page_title").alias("old_title")
        )
        rows = step.state.join(before, "page_id").where(
            (F.col("old_namespace") != F.col("page_namespace")) | (F.col("old_title") != F.col("page_title"))
        )
        frames.append(
            rows.select(
                F.lit(step.snapshot).cast("date").alias("snapshot"),
                "page_id",
                "old_namespace",
                "old_title",
                F.col("page_namespace").alias("new_namespace"),
                F.col("page_title").alias("new_title"),
            )
        )
    return _union_all(frames)


def id_title_conflicts(merge: PageMerge) -> DataFrame:
    """Staged new ids absorbed by an existing page that holds their title."""
    frames = [
        step.absorbed.select(
            F.lit(step.snapshot).cast("date").alias("snapshot"), "new_id", "kept_id", "page_namespace", "page_title"
        )
        for step in merge.steps
    ]
    return _union_all(frames)


def _next_snapshot_map(spark, snapshots: Sequence) -> DataFrame:
    pairs = [(a, b) for a, b in zip(snapshots, list(snapshots[1:]) + [None])]
    return spark.createDataFrame(pairs, "snapshot date, _next date")


def dump_set_changes(
    rows: DataFrame, key: Sequence[str], group: Sequence[str], snapshots: Sequence
) -> DataFrame:
    """Per snapshot and group: keys added and dropped against the previous dump.

    ``rows`` is DF[snapshot, *key]; the set before the first snapshot is empty.
    """
    key, group = list(key), list(group)
    spark = rows.sparkSession
    current = rows.select("snapshot", *key).distinct().withColumn("_cur", F.lit(True))
    nexts = F.broadcast(_next_snapshot_map(spark, list(snapshots)))
    previous = (
        current.join(nexts, "snapshot")
        .where(F.col("_next").isNotNull())
        .select(F.col("_next").alias("snapshot"), *key, F.lit(True).alias("_prev"))
    )
    both = current.join(previous, ["snapshot", *key], "full_outer")
    added = (F.col("_cur").isNotNull() & F.col("_prev").isNull()).cast("bigint")
    dropped = (F.col("_prev").isNotNull() & F.col("_cur").isNull()).cast("bigint")
    return (
        both.groupBy("snapshot", *group)
        .agg(F.sum(added).alias("n_added"), F.sum(dropped).alias("n_dropped"))
        .where((F.col("n_added") > 0) | (F.col("n_dropped") > 0))
    )


def running_sizes(first_entry: DataFrame, entry_col: str, snapshots: Sequence) -> DataFrame:
    """DF[snapshot, production_rows]: rows whose first entry is at or before each snapshot.

    Rows are counted per entry snapshot (a handful of groups, aggregated
    partially), then summed cumulatively over the snapshot list.
    """
    spark = first_entry.sparkSession
    per = first_entry.groupBy(F.col(entry_col).alias("snapshot")).agg(F.count(F.lit(1)).alias("_n"))
    snaps = spark.createDataFrame([(s,) for s in snapshots], "snapshot date")
    upto = Window.orderBy("snapshot").rowsBetween(Window.unboundedPreceding, 0)
    return (
        snaps.join(per, "snapshot", "left")
        .select("snapshot", F.sum(F.coalesce("_n", F.lit(0))).over(upto).cast("bigint").alias("production_rows"))
    )


def load_audit(
    wiki_page: DataFrame,
    merge: PageMerge,
    wiki_pagelinks: DataFrame,
    link_classes: DataFrame,
    links_first: DataFrame,
    wiki_categorylinks: DataFrame,
    membership_classes: DataFrame,
    memberships_first: DataFrame,
    snapshots: Sequence,
    link_valid,
    membership_valid,
) -> DataFrame:
    """Accounting of every staged row per snapshot and table.

    staged = rejected + repeated + orphan + kept, plus the production size after the snapshot.
    """
    spark = wiki_page.sparkSession
    valid = page_is_valid()
    pages = wiki_page.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.sum((~valid).cast("bigint")).alias("rejected_rows"),
        F.sum(valid.cast("bigint")).alias("_valid"),
        F.count_distinct(F.when(valid, F.col("page_id"))).alias("kept_rows"),
    ).select(
        "snapshot", F.lit("page").alias("table_name"), "staged_rows", "rejected_rows",
        (F.col("_valid") - F.col("kept_rows")).alias("repeated_rows"), F.lit(0).cast("bigint").alias("orphan_rows"),
        "kept_rows",
    )
    page_sizes = running_sizes(merge.final, "first_snapshot", snapshots).withColumn("table_name", F.lit("page"))

    def links_part(raw, classes, first, valid_col, name):
        counts = raw.groupBy("snapshot").agg(
            F.count(F.lit(1)).alias("staged_rows"),
            F.sum((~valid_col).cast("bigint")).alias("rejected_rows"),
            F.sum(valid_col.cast("bigint")).alias("_valid"),
        )
        cls = classes.groupBy("snapshot").agg(
            F.sum((~F.col("kept")).cast("bigint")).alias("orphan_rows"),
            F.sum(F.col("kept").cast("bigint")).alias("kept_rows"),
        )
        part = counts.join(cls, "snapshot", "left").select(
            "snapshot", F.lit(name).alias("table_name"), "staged_rows", "rejected_rows",
            (F.col("_valid") - F.coalesce("orphan_rows", F.lit(0)) - F.coalesce("kept_rows", F.lit(0))).alias(
                "repeated_rows"
            ),
            F.coalesce("orphan_rows", F.lit(0)).alias("orphan_rows"),
            F.coalesce("kept_rows", F.lit(0)).alias("kept_rows"),
        )
        sizes = running_sizes(first, "first_kept", snapshots).withColumn("table_name", F.lit(name))
        return part, sizes

    lp, ls = links_part(wiki_pagelinks, link_classes, links_first, link_valid, "pagelinks")
    cp, cs = links_part(wiki_categorylinks, membership_classes, memberships_first, membership_valid, "categorylinks")
    counts = pages.unionByName(lp).unionByName(cp)
    sizes = page_sizes.unionByName(ls).unionByName(cs)
    grid = F.broadcast(
        spark.createDataFrame(
            [(s, t) for s in snapshots for t in ("page", "pagelinks", "categorylinks")], "snapshot date, table_name string"
        )
    )
    zero = F.lit(0).cast("bigint")
    return (
        grid.join(counts, ["snapshot", "table_name"], "left")
        .join(sizes, ["snapshot", "table_name"], "left")
        .select(
            "snapshot",
            "table_name",
            *[
                F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
                for c in ("staged_rows", "rejected_rows", "repeated_rows", "orphan_rows", "kept_rows", "production_rows")
            ],
        )
    )


def orphan_source_summary(link_classes: DataFrame, membership_classes: DataFrame, page: DataFrame) -> DataFrame:
    """Per unknown source id: orphan rows of each kind, first and last snapshot, and whether it became a page."""
    links = link_classes.where(~F.col("kept")).select(
        F.col("pl_from").alias("src"), "snapshot", F.lit(1).alias("_pl"), F.lit(0).alias("_cl")
    )
    members = membership_classes.where(~F.col("kept")).select(
        F.col("cl_from").alias("src"), "snapshot", F.lit(0).alias("_pl"), F.lit(1).alias("_cl")
    )
    per = links.unionByName(members).groupBy("src").agg(
        F.sum("_pl").cast("bigint").alias("n_pagelinks"),
        F.sum("_cl").cast("bigint").alias("n_categorylinks"),
        F.min("snapshot").alias("first_snapshot"),
        F.max("snapshot").alias("last_snapshot"),
    )
    ids = page.select(F.col("page_id").alias("src"), F.lit(True).alias("_page"))
    return per.join(ids, "src", "left").select(
        "src", "n_pagelinks", "n_categorylinks", "first_snapshot", "last_snapshot",
        F.coalesce("_page", F.lit(False)).alias("later_page"),
    )


def future_touched_pages(wiki_page: DataFrame) -> DataFrame:
    """Valid staged pages stamped at or after the day following their dump."""
    rows = valid_page_rows(wiki_page).select("snapshot", "page_id", F.col("page_touched").alias("touched_at")).distinct()
    midnight = utc_day_start("snapshot")
    ahead = epoch_seconds("touched_at") - epoch_seconds(midnight)
    return rows.where(ahead >= 86_400).select("snapshot", "page_id", "touched_at", ahead.cast("bigint").alias("ahead_seconds"))

