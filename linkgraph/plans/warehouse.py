"""The merged production state derived from landed snapshots.

:class:`Warehouse` turns the three landed tables into the production tables
(page, pagelinks, categorylinks) and the derived scores, materializing each
intermediate once: as a named Parquet table in an output folder when one is
given (the shared warehouse gets a fresh one below the checkpoint folder), else
with a reliable checkpoint.  Reports and jobs read its
properties; nothing is computed until a property is first used.

:func:`warehouse_for` shares one warehouse between calls on the same session
and input files, the way reports share one refresh.
"""

from __future__ import annotations

import threading
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators import merge as M
from linkgraph.operators import outdatedness as O
from linkgraph.operators import staging as S
from linkgraph.session import materialize, scratch_path, use_utc
from linkgraph.sources.tables import (
    WIKI_CATEGORYLINKS,
    WIKI_PAGE,
    WIKI_PAGELINKS,
    for_lookups,
    read_table,
    table_path,
    write_table,
)


def distinct_snapshots(*frames: DataFrame) -> list:
    """Sorted distinct snapshot dates of the given tables (a handful of values)."""
    snaps = None
    for f in frames:
        s = f.select("snapshot").where(F.col("snapshot").isNotNull()).distinct()
        snaps = s if snaps is None else snaps.union(s)
    return sorted({r.snapshot for r in snaps.distinct().collect()})


class Warehouse:
    """Production tables and scores after merging every landed snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        wiki_page: DataFrame,
        wiki_pagelinks: DataFrame | None = None,
        wiki_categorylinks: DataFrame | None = None,
        check_keys: bool = True,
        out_dir: str | None = None,
    ):
        self.spark = use_utc(spark)
        self.out_dir = out_dir
        self.wiki_page = wiki_page
        self.wiki_pagelinks = wiki_pagelinks
        self.wiki_categorylinks = wiki_categorylinks
        self.check_keys = check_keys

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, out_dir: str | None = None) -> Warehouse:
        return cls(
            spark,
            read_table(spark, data_dir, WIKI_PAGE),
            read_table(spark, data_dir, WIKI_PAGELINKS),
            read_table(spark, data_dir, WIKI_CATEGORYLINKS),
            out_dir=out_dir,
        )

    def _save(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Materialize ``df``: as the named table ``<out_dir>/<name>`` when an output folder is set."""
        if self.out_dir is None:
            return materialize(df)
        return write_table(df, f"{self.out_dir}/{name}", partition_by)

    # pages -----------------------------------------------------------------
    @cached_property
    def page_snapshots(self) -> list:
        return distinct_snapshots(self.wiki_page)

    @cached_property
    def all_snapshots(self) -> list:
        frames = [f for f in (self.wiki_page, self.wiki_pagelinks, self.wiki_categorylinks) if f is not None]
        return distinct_snapshots(*frames)

    @cached_property
    def staged_pages(self) -> DataFrame:
        """One winning valid row per snapshot and id, computed once for all snapshots."""
        return self._save(S.stage_pages(self.wiki_page), "staged_page", partition_by="snapshot")

    @cached_property
    def quarantine(self) -> DataFrame:
        """Distinct landed page rows the production schema rejects, with the reason."""
        return self._save(S.conform_pages(self.wiki_page), "quarantine_page")

    @cached_property
    def page_merge(self) -> M.PageMerge:
        self.quarantine
        return M.merge_page_snapshots(self.staged_pages, self.page_snapshots, check=self.check_keys)

    @cached_property
    def page_state(self) -> DataFrame:
        """The page table after the last snapshot, with the snapshot each page entered."""
        if self.out_dir is None:
            return self.page_merge.final
        return self._save(self.page_merge.final, "page")

    @property
    def page(self) -> DataFrame:
        """Production page table: DF[page_id, page_namespace, page_title, page_touched]."""
        return self.page_state.select(*M.PAGE_COLUMNS)

    @property
    def page_first(self) -> DataFrame:
        return self.page_state.select("page_id", "first_snapshot")

    # links and memberships --------------------------------------------------
    @cached_property
    def link_verdicts(self) -> DataFrame:
        staged = S.staged_link_rows(self.wiki_pagelinks)
        return self._save(M.classify_by_source(staged, self.page_first, "pl_from"), "pagelinks_verdicts")

    @property
    def link_classes(self) -> DataFrame:
        """Distinct valid staged links per snapshot, marked kept or orphaned."""
        return self.link_verdicts.drop("first_kept")

    @cached_property
    def membership_verdicts(self) -> DataFrame:
        staged = S.staged_membership_rows(self.wiki_categorylinks)
        return self._save(M.classify_by_source(staged, self.page_first, "cl_from"), "categorylinks_verdicts")

    @property
    def membership_classes(self) -> DataFrame:
        return self.membership_verdicts.drop("first_kept")

    @cached_property
    def pagelinks_history(self) -> DataFrame:
        """Merged links with the first snapshot that kept them and the page they lead to, if any."""
        merged = M.merged_set(self.link_verdicts, S.LINK_KEY)
        return self._save(O.resolve_links(merged, self.page, how="left"), "pagelinks")

    @cached_property
    def categorylinks_history(self) -> DataFrame:
        merged = M.merged_set(self.membership_verdicts, S.MEMBERSHIP_KEY)
        return self._save(for_lookups(merged, "cl_to", "cl_from"), "categorylinks")

    @property
    def pagelinks(self) -> DataFrame:
        """Production page links: DF[pl_from, pl_namespace, pl_title]."""
        return self.pagelinks_history.select(*S.LINK_KEY)

    @property
    def resolved_links(self) -> DataFrame:
        """Production page links with their target page: adds target_id and target_touched, null if dangling."""
        return self.pagelinks_history.select(*S.LINK_KEY, "target_id", "target_touched")

    @property
    def categorylinks(self) -> DataFrame:
        """Production memberships: DF[cl_from, cl_to]."""
        return self.categorylinks_history.select(*S.MEMBERSHIP_KEY)

    # scores -----------------------------------------------------------------
    @cached_property
    def outdatedness(self) -> DataFrame:
        """pageoutdatedness: DF[page_id, page_behind]."""
        return self._save(O.page_outdatedness(self.page, self.resolved_links), "pageoutdatedness")

    @cached_property
    def outdatedness_target_newer(self) -> DataFrame:
        return self._save(
            O.page_outdatedness(self.page, self.resolved_links, O.TARGET_NEWER),
            "pageoutdatedness_target_newer",
        )

    @cached_property
    def ranking(self) -> DataFrame:
        """categoryoutdated: the flagship ranking of the ten largest categories."""
        return self._save(O.category_outdated(self.page, self.categorylinks, self.outdatedness, n=10), "categoryoutdated")

    # state after each snapshot ---------------------------------------------
    def state_after(self, snapshot) -> tuple[DataFrame, DataFrame, DataFrame]:
        """(page, pagelinks, categorylinks) as they stood after ``snapshot``."""
        page_state = self.page_merge.initial
        for step in self.page_merge.steps:
            if step.snapshot <= snapshot:
                page_state = step.state
        until = F.col("first_kept") <= F.lit(snapshot)
        return (
            page_state.select(*M.PAGE_COLUMNS),
            self.pagelinks_history.where(until).select(*S.LINK_KEY),
            self.categorylinks_history.where(until).select(*S.MEMBERSHIP_KEY),
        )

    @cached_property
    def score_history(self) -> DataFrame:
        """DF[snapshot, page_id, page_behind]: the scores as they stood after each page snapshot."""
        return self._save(self._after_each(lambda page, links, *_: O.page_outdatedness(page, links)), "score_history")

    @cached_property
    def ranking_history(self) -> DataFrame:
        """The ranking of the ten largest categories as it stood after each page snapshot."""

        def ranking(page: DataFrame, _: DataFrame, members: DataFrame, snapshot) -> DataFrame:
            scores = self.score_history.where(F.col("snapshot") == F.lit(snapshot)).drop("snapshot")
            return O.category_outdated(page, members, scores, n=10)

        return self._save(self._after_each(ranking), "ranking_history")

    def _after_each(self, report) -> DataFrame:
        """``report(page, pagelinks, categorylinks, snapshot)`` for the state after every page snapshot."""
        parts = [
            report(*self.state_after(s), s).select(F.lit(s).cast("date").alias("snapshot"), "*")
            for s in self.page_merge.snapshots
        ]
        return reduce(DataFrame.unionByName, parts)


_CACHE: dict = {}
_LOCK = threading.Lock()


def _fingerprint(spark: SparkSession, data_dir: str) -> tuple:
    """Name, length and time of every input file, so that a table rewritten in place is noticed."""
    paths = [table_path(data_dir, name) for name in (WIKI_PAGE, WIKI_PAGELINKS, WIKI_CATEGORYLINKS)]
    files = spark.read.format("binaryFile").load(paths).select("path", "length", F.unix_micros("modificationTime"))
    return tuple(sorted(map(tuple, files.collect())))


def warehouse_for(spark: SparkSession, data_dir: str) -> Warehouse:
    """The shared warehouse of ``data_dir`` on this session, built on first use."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), _fingerprint(spark, data_dir))
    with _LOCK:
        wh = _CACHE.get(key)
        if wh is None or wh.spark.sparkContext._jsc is None:
            wh = Warehouse.from_dir(spark, data_dir, out_dir=scratch_path(spark, "warehouse"))
            _CACHE[key] = wh
        return wh


def clear_cache() -> None:
    """Forget shared warehouses, so the next call recomputes from the landed tables."""
    with _LOCK:
        _CACHE.clear()
