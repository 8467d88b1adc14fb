"""Merging snapshots into the keyed production tables.

Pages carry two unique keys, the id and (namespace, title).  Each snapshot is
applied in date order:

1. a staged id already present overwrites namespace, title and touch time;
2. a staged new id whose (namespace, title) now belongs to a page only updates
   that page's touch time, and the page keeps its id;
3. the other new ids are inserted.

Renames are applied together, so title swaps succeed; the job fails only when
the state after a snapshot repeats a (namespace, title).  Nothing is deleted,
so an id that entered the state at snapshot ``s`` belongs to every later state.
That makes link validation a single join: a staged link of snapshot ``s`` is
kept when its source id entered the page state at or before ``s``.

Each snapshot's page state is checkpointed, which cuts the lineage of the loop
and lets a restarted job reuse finished snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgraph.session import materialize

STATE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), False),
        T.StructField("page_namespace", T.IntegerType(), False),
        T.StructField("page_title", T.StringType(), False),
        T.StructField("page_touched", T.TimestampType(), False),
        T.StructField("first_snapshot", T.DateType(), False),
    ]
)
PAGE_COLUMNS = ["page_id", "page_namespace", "page_title", "page_touched"]
TITLE_KEY = ["page_namespace", "page_title"]


class KeyViolation(RuntimeError):
    """A production key would repeat; the refresh must not publish."""


@dataclass
class SnapshotStep:
    """What applying one snapshot did to the page state."""

    snapshot: date
    staged: DataFrame  # DF[page_id, page_namespace, page_title, page_touched]
    state: DataFrame  # DF[page_id, page_namespace, page_title, page_touched, first_snapshot]
    absorbed: DataFrame  # DF[new_id, kept_id, page_namespace, page_title, page_touched]


@dataclass
class PageMerge:
    """The page state after every snapshot, in date order."""

    initial: DataFrame
    steps: list[SnapshotStep] = field(default_factory=list)

    @property
    def snapshots(self) -> list[date]:
        return [s.snapshot for s in self.steps]

    @property
    def final(self) -> DataFrame:
        return self.steps[-1].state if self.steps else self.initial

    def state_before(self, i: int) -> DataFrame:
        return self.steps[i - 1].state if i > 0 else self.initial


def empty_state(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], STATE_SCHEMA)


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """DF[keys..., n]: key values carried by more than one row (a partial aggregation)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def find_title_repeats(state: DataFrame) -> DataFrame:
    """(namespace, title) pairs held by more than one page."""
    return key_violations(state, TITLE_KEY)


def apply_snapshot(state: DataFrame, staged: DataFrame, snapshot, scope: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Upsert one snapshot's staged pages (one row per id) into ``state``.

    One full outer join on the id splits the staged rows into updates of known
    pages and new ids; one window over the pages that then share a (namespace,
    title), seldom more than one, tells absorbed from inserted pages.
    Returns the new state (not yet checked or materialized) and the absorbed
    new ids.  ``scope`` names extra key columns (such as a wiki) that keep
    independent page tables apart.
    """
    scope = list(scope)
    page_key, title_key = [*scope, "page_id"], [*scope, *TITLE_KEY]
    incoming = staged.select(
        *page_key,
        F.col("page_namespace").alias("_ns"),
        F.col("page_title").alias("_title"),
        F.col("page_touched").alias("_touched"),
    )
    joined = state.withColumn("_known", F.lit(True)).join(incoming, page_key, "full_outer")
    merged = joined.select(
        *page_key,
        F.coalesce("_ns", "page_namespace").alias("page_namespace"),
        F.coalesce("_title", "page_title").alias("page_title"),
        F.coalesce("_touched", "page_touched").alias("page_touched"),
        F.coalesce("first_snapshot", F.lit(snapshot).cast("date")).alias("first_snapshot"),
        F.col("_known").isNotNull().alias("_known"),
    )
    same_title = Window.partitionBy(*title_key)
    newest = F.max(F.when(~F.col("_known"), F.col("page_touched"))).over(same_title)
    # A known page takes the latest touch time among the new ids that carry its title.
    touched = F.coalesce(F.when(F.col("_known"), F.col("_newest")), "page_touched")
    upserted = (
        merged.select("*", F.max("_known").over(same_title).alias("_owned"), newest.alias("_newest"))
        .where("_known or not _owned")
        .select(*page_key, *TITLE_KEY, touched.alias("page_touched"), "first_snapshot")
    )
    owners = merged.where("_known").select(F.col("page_id").alias("kept_id"), *title_key)
    absorbed = merged.where("not _known").join(owners, title_key).select(
        *scope, F.col("page_id").alias("new_id"), "kept_id", *TITLE_KEY, "page_touched"
    )
    return upserted, absorbed


def merge_page_snapshots(
    staged_pages: DataFrame,
    snapshots: list[date],
    initial: DataFrame | None = None,
    check: bool = True,
) -> PageMerge:
    """Apply each snapshot of ``staged_pages`` in date order.

    ``staged_pages`` is DF[snapshot, page_id, page_namespace, page_title,
    page_touched] with one row per snapshot and id.  Each state is
    checkpointed before the next snapshot reads it.  With ``check``, the
    states of all snapshots are then checked together, in one job, and a
    repeated (namespace, title) raises :class:`KeyViolation`.
    """
    spark = staged_pages.sparkSession
    state = initial if initial is not None else empty_state(spark)
    merge = PageMerge(initial=state)
    for snap in sorted(snapshots):
        staged = staged_pages.where(F.col("snapshot") == F.lit(snap)).select(*PAGE_COLUMNS)
        nxt, _ = apply_snapshot(state, staged, snap)
        nxt = materialize(nxt)
        merge.steps.append(SnapshotStep(snapshot=snap, staged=staged, state=nxt, absorbed=absorbed_ids(nxt, state, staged)))
        state = nxt
    if check:
        check_states(merge)
    return merge


def absorbed_ids(state: DataFrame, previous: DataFrame, staged: DataFrame) -> DataFrame:
    """Staged new ids whose title belongs to another page after the snapshot.

    Inserted pages own their own title, so a new id whose title is held by a
    different id in the resulting state was absorbed by that page.
    """
    new = staged.join(previous.select("page_id"), "page_id", "left_anti")
    owners = state.select(F.col("page_id").alias("kept_id"), *TITLE_KEY)
    return (
        new.join(owners, TITLE_KEY)
        .where(F.col("kept_id") != F.col("page_id"))
        .select(F.col("page_id").alias("new_id"), "kept_id", *TITLE_KEY, "page_touched")
    )


def check_state(state: DataFrame, snapshot) -> None:
    """Raise :class:`KeyViolation` if one state repeats a (namespace, title)."""
    found = find_title_repeats(state).limit(5).collect()
    if found:
        shown = ", ".join(f"({r.page_namespace}, {r.page_title!r}) x{r.n}" for r in found)
        raise KeyViolation(f"{snapshot}: repeated (namespace, title): {shown}")


def check_states(merge: PageMerge) -> None:
    """Raise :class:`KeyViolation` if any state repeats a (namespace, title)."""
    repeats = None
    for step in merge.steps:
        r = find_title_repeats(step.state).limit(5).select(F.lit(step.snapshot).alias("snapshot"), "*")
        repeats = r if repeats is None else repeats.unionByName(r)
    if repeats is None:
        return
    found = repeats.limit(5).collect()
    if found:
        shown = ", ".join(f"{r.snapshot}: ({r.page_namespace}, {r.page_title!r}) x{r.n}" for r in found)
        raise KeyViolation(f"repeated (namespace, title): {shown}")


def classify_by_source(staged: DataFrame, page_first: DataFrame, src: str) -> DataFrame:
    """Mark each distinct staged row kept or orphaned against the page state.

    ``staged`` has a ``snapshot`` column and the source id column ``src``;
    ``page_first`` is DF[page_id, first_snapshot].  A row is kept when its
    source entered the page state at or before the row's snapshot.
    ``first_kept`` is the first snapshot that kept the same link or membership.
    The staged rows are dealt out by source id once, which the join, the
    de-duplication and the window all use; copies of a link in several
    snapshots end up beside each other.
    """
    firsts = page_first.select(F.col("page_id").alias(src), "first_snapshot")
    cols = [c for c in staged.columns]
    joined = staged.repartition(src).join(firsts, src, "left")
    kept = F.col("first_snapshot").isNotNull() & (F.col("first_snapshot") <= F.col("snapshot"))
    same_link = Window.partitionBy(*(c for c in cols if c != "snapshot"))
    first_kept = F.min(F.when(F.col("kept"), F.col("snapshot"))).over(same_link)
    return joined.groupBy(*cols).agg(F.max(kept).alias("kept")).withColumn("first_kept", first_kept)


def merged_set(classified: DataFrame, key: list[str]) -> DataFrame:
    """Union of kept rows over all snapshots, one row per key, with the first snapshot that kept it."""
    return classified.where("kept and snapshot = first_kept").select(*key, "first_kept")
