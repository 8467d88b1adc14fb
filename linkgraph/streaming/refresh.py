"""Keeping the production tables current while landed rows stream in.

Page, link and membership rows arrive as one stream (each table projected to a
common row shape), processed by ``foreachBatch``.  Rows land in loaded-at
order, so a late row of an older snapshot can arrive after rows of newer ones;
the snapshot column, not arrival, decides what wins.  Each micro-batch:

1. appends its raw page rows to the landing area (one folder per batch id);
2. re-merges pages from the earliest snapshot the batch touches onward,
   starting from the stored state of the snapshot before it, and stores the
   new states (earlier snapshots are reused untouched);
3. classifies links and memberships: new ones against the current page state,
   and earlier verdicts again for sources whose first snapshot moved;
   verdicts are append-only events and the latest event of a key counts;
4. updates the running outputs (category sizes, page outdatedness) for the
   categories and source pages this batch affected, carrying the rest over.

A snapshot can land over several batches, so a state built from part of a
snapshot may repeat a (namespace, title) that the rest of the snapshot
resolves (one half of a rename chain has landed, the other has not).  Such
repeats are recorded per batch (:meth:`StreamingRefresh.title_repeats`)
instead of stopping the stream; once every row has landed the states equal
the batch merge, and :meth:`StreamingRefresh.check_titles` fails where that does.

Every write of batch ``b`` goes to a path named after ``b`` and every read in
batch ``b`` ignores paths of batches ``>= b``, so replaying a batch after a
failure overwrites its partial output and neither loses nor double-applies
rows.  The stream's own checkpoint records which files were consumed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgraph.functions.text import fits_title
from linkgraph.operators import merge as M
from linkgraph.operators import outdatedness as O
from linkgraph.operators import staging as S
from linkgraph.session import materialize, use_utc
from linkgraph.sources.tables import read_if_there
from linkgraph.streaming.sources import run_available

ROW = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("snapshot", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("page_namespace", T.IntegerType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("page_touched", T.StringType()),
        T.StructField("src", T.LongType()),
        T.StructField("namespace", T.IntegerType()),
        T.StructField("target", T.StringType()),
    ]
)
LINK_KINDS = {"pagelinks": "page", "categorylinks": "category"}
EVENT_KEY = ["snapshot", "src", "namespace", "target"]
LANDED_PAGE = T.StructType([f for f in ROW.fields if f.name in S.PAGE_FIELDS + ["loaded_at"]])
STATE_LOG = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("snapshot", T.DateType()), T.StructField("path", T.StringType())]
)
EVENT = T.StructType(
    [
        T.StructField("snapshot", T.DateType()),
        T.StructField("src", T.LongType()),
        T.StructField("namespace", T.IntegerType()),
        T.StructField("target", T.StringType()),
        T.StructField("kept", T.BooleanType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _null(name: str, dtype: str):
    return F.lit(None).cast(dtype).alias(name)


def as_rows(wiki_page: DataFrame | None, wiki_pagelinks: DataFrame | None, wiki_categorylinks: DataFrame | None):
    """Project the landed tables (batch or streaming) onto one row shape and union them."""
    parts = []
    if wiki_page is not None:
        parts.append(
            wiki_page.select(
                F.lit("page").alias("kind"), "snapshot", "loaded_at",
                F.col("page_id").cast("bigint"), F.col("page_namespace").cast("int"), "page_title", "page_touched",
                _null("src", "bigint"), _null("namespace", "int"), _null("target", "string"),
            )
        )
    if wiki_pagelinks is not None:
        parts.append(
            wiki_pagelinks.select(
                F.lit("pagelinks").alias("kind"), "snapshot", _null("loaded_at", "timestamp"),
                _null("page_id", "bigint"), _null("page_namespace", "int"), _null("page_title", "string"),
                _null("page_touched", "string"),
                F.col("pl_from").cast("bigint").alias("src"), F.col("pl_namespace").cast("int").alias("namespace"),
                F.col("pl_title").alias("target"),
            )
        )
    if wiki_categorylinks is not None:
        parts.append(
            wiki_categorylinks.select(
                F.lit("categorylinks").alias("kind"), "snapshot", _null("loaded_at", "timestamp"),
                _null("page_id", "bigint"), _null("page_namespace", "int"), _null("page_title", "string"),
                _null("page_touched", "string"),
                F.col("cl_from").cast("bigint").alias("src"), _null("namespace", "int"), F.col("cl_to").alias("target"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class StreamingRefresh:
    """State folder and micro-batch logic of the streaming refresh."""

    spark: SparkSession
    state_dir: str

    # --- paths and readers --------------------------------------------------
    def _path(self, *parts) -> str:
        return "/".join([self.state_dir, *map(str, parts)])

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        return read_if_there(self.spark, path, schema)

    def _batches_before(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.where(F.col("batch_id") < F.lit(batch_id))

    def landed_pages(self, upto: int) -> DataFrame:
        schema = T.StructType([*LANDED_PAGE.fields, T.StructField("batch_id", T.LongType())])
        return self._read(self._path("landed_page"), schema).where(F.col("batch_id") <= F.lit(upto))

    def state_log(self, before: int) -> dict:
        """Latest stored state per snapshot, written by batches before ``before``."""
        log = self._batches_before(self._read(self._path("state_log"), STATE_LOG), before)
        latest: dict = {}
        for r in log.collect():
            if r.snapshot not in latest or r.batch_id >= latest[r.snapshot][0]:
                latest[r.snapshot] = (r.batch_id, r.path)
        return {s: p for s, (_, p) in sorted(latest.items())}

    def state(self, path: str | None) -> DataFrame:
        if path is None:
            return M.empty_state(self.spark)
        return self.spark.read.schema(M.STATE_SCHEMA).parquet(path)

    def final_state(self, before: int | None = None) -> DataFrame:
        log = self.state_log(before if before is not None else 2**62)
        return self.state(log[max(log)] if log else None)

    def _events(self, kind: str, before: int | None = None) -> DataFrame:
        events = self._read(self._path("verdicts", kind), EVENT)
        return events if before is None else self._batches_before(events, before)

    def verdicts(self, kind: str, before: int | None = None) -> DataFrame:
        """Latest verdict per staged key, dealt out by source: what follows per source or link moves nothing again."""
        latest = Window.partitionBy(*EVENT_KEY).orderBy(F.col("batch_id").desc())
        return (
            self._events(kind, before).repartition("src").withColumn("_r", F.row_number().over(latest))
            .where(F.col("_r") == 1)
            .drop("_r")
        )

    def kept(self, kind: str, before: int | None = None) -> DataFrame:
        return self.verdicts(kind, before).where("kept").select("src", "namespace", "target").distinct()

    # --- one micro-batch ----------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        use_utc(self.spark)
        batch = materialize(batch)
        before = materialize(self.final_state(batch_id).select(*M.PAGE_COLUMNS, "first_snapshot"))
        before_first = before.select("page_id", F.col("first_snapshot").alias("_old"))
        pages = batch.where(F.col("kind") == "page").select(*LANDED_PAGE.fieldNames())
        pages.write.mode("overwrite").parquet(
            self._path("landed_page", f"batch_id={batch_id}")
        )
        S.conform_pages(pages).write.mode("overwrite").parquet(self._path("quarantine", f"batch_id={batch_id}"))
        snaps = sorted({r.snapshot for r in pages.select("snapshot").distinct().collect() if r.snapshot})
        if snaps:
            self._remerge(snaps[0], batch_id)
        first = self.final_state(batch_id + 1).select("page_id", "first_snapshot")
        moved = (
            before_first.join(first, "page_id", "full_outer")
            .where(~F.col("_old").eqNullSafe(F.col("first_snapshot")))
            .select(F.col("page_id").alias("src"))
        )
        for kind in LINK_KINDS:
            self._classify(batch.where(F.col("kind") == kind), kind, first, moved, batch_id)
        self._outputs(batch_id, before.select(*M.PAGE_COLUMNS))

    def _remerge(self, since, batch_id: int) -> None:
        landed = self.landed_pages(batch_id)
        staged_all = S.stage_pages(landed)
        snaps = sorted(
            {r.snapshot for r in landed.where(F.col("snapshot") >= F.lit(since)).select("snapshot").distinct().collect()}
        )
        log = self.state_log(batch_id)
        earlier = [s for s in log if s < since]
        state = self.state(log[earlier[-1]] if earlier else None)
        rows, repeats = [], []
        for snap in snaps:
            staged = staged_all.where(F.col("snapshot") == F.lit(snap)).select(*M.PAGE_COLUMNS)
            nxt, _ = M.apply_snapshot(state, staged, snap)
            path = self._path("states", f"snapshot={snap.isoformat()}", f"batch_id={batch_id}")
            nxt.write.mode("overwrite").parquet(path)
            state = self.spark.read.schema(M.STATE_SCHEMA).parquet(path)
            repeats.append(M.find_title_repeats(state).select(F.lit(snap).cast("date").alias("snapshot"), "*"))
            rows.append((batch_id, snap, path))
        found = repeats[0]
        for r in repeats[1:]:
            found = found.unionByName(r)
        found.write.mode("overwrite").parquet(self._path("title_repeats", f"batch_id={batch_id}"))
        self.spark.createDataFrame(rows, STATE_LOG).coalesce(1).write.mode("append").parquet(self._path("state_log"))

    def _classify(self, rows: DataFrame, kind: str, first: DataFrame, moved: DataFrame, batch_id: int) -> None:
        valid = rows.where(fits_title("target")).select(*EVENT_KEY, F.lit(False).alias("_known"))
        known = self._events(kind, batch_id).select(*EVENT_KEY, F.lit(True).alias("_known"))
        # Dealt out by source once, for the grouping and both joins.
        keys = valid.unionByName(known).repartition("src").groupBy(*EVENT_KEY).agg(F.max("_known").alias("_known"))
        firsts = first.select(F.col("page_id").alias("src"), "first_snapshot")
        classified = (
            keys.join(moved.withColumn("_moved", F.lit(True)), "src", "left")
            .where("not _known or _moved")
            .join(firsts, "src", "left")
            .select(
                *EVENT_KEY,
                (F.col("first_snapshot").isNotNull() & (F.col("first_snapshot") <= F.col("snapshot"))).alias("kept"),
            )
        )
        classified.write.mode("overwrite").parquet(self._path("verdicts", kind, f"batch_id={batch_id}"))

    def _outputs(self, batch_id: int, before_page: DataFrame) -> None:
        """Update the running outputs for what this batch changed.

        Category sizes are recounted only for categories with a new verdict in
        this batch; scores only for sources with a new link verdict, for pages
        whose row changed, and for sources linking to a changed page's old or
        new title.  Everything else is carried over from the previous output.
        """
        events = T.StructType([f for f in EVENT.fields if f.name != "batch_id"])
        member_events = self._read(self._path("verdicts", "categorylinks", f"batch_id={batch_id}"), events)
        touched = member_events.select("target").distinct()
        recount = (
            self.kept("categorylinks", batch_id + 1)
            .join(touched, "target", "left_semi")
            .groupBy(F.col("target").alias("category"))
            .agg(F.count(F.lit(1)).alias("size"))
        )
        kept_sizes = self._previous_output("category_sizes", SIZES, batch_id).join(
            touched.withColumnRenamed("target", "category"), "category", "left_anti"
        )
        kept_sizes.unionByName(recount).write.mode("overwrite").parquet(
            self._path("outputs", "category_sizes", f"batch_id={batch_id}")
        )

        page = self.final_state(batch_id + 1).select(*M.PAGE_COLUMNS)
        earlier, links = (
            self.kept("pagelinks", before).toDF("pl_from", "pl_namespace", "pl_title") for before in (batch_id, batch_id + 1)
        )
        changed = _changed_pages(before_page, page)
        titles = (
            changed.select(F.col("_ns").alias("pl_namespace"), F.col("_title").alias("pl_title"))
            .unionByName(changed.select(F.col("page_namespace").alias("pl_namespace"), F.col("page_title").alias("pl_title")))
            .where(F.col("pl_namespace").isNotNull() & F.col("pl_title").isNotNull())
            .distinct()
        )
        link_events = self._read(self._path("verdicts", "pagelinks", f"batch_id={batch_id}"), events)
        own = changed.select(F.col("page_id").alias("pl_from")).unionByName(link_events.select(F.col("src").alias("pl_from")))
        own = materialize(own.distinct())
        # Sources without a new verdict have earlier ones only, and just their links have to meet the changed titles.
        linking = earlier.join(own, "pl_from", "left_anti").join(titles, ["pl_namespace", "pl_title"], "left_semi")
        affected = materialize(own.unionByName(linking.select("pl_from").distinct()))
        rescored = O.page_outdatedness(page, links.join(affected, "pl_from", "left_semi"))
        kept_scores = self._previous_output("page_outdatedness", SCORES, batch_id).join(
            affected.withColumnRenamed("pl_from", "page_id"), "page_id", "left_anti"
        )
        kept_scores.unionByName(rescored).write.mode("overwrite").parquet(
            self._path("outputs", "page_outdatedness", f"batch_id={batch_id}")
        )

    def _previous_output(self, name: str, schema: T.StructType, batch_id: int) -> DataFrame:
        """The newest version of an output written by a batch before ``batch_id``."""
        out = self._read(self._path("outputs", name), T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
        out = self._batches_before(out, batch_id)
        last = out.agg(F.max("batch_id").alias("_b"))
        return out.join(F.broadcast(last), F.col("batch_id") == F.col("_b")).select(*schema.fieldNames())

    # --- results --------------------------------------------------------------
    def latest_output(self, name: str, schema: T.StructType) -> DataFrame:
        out = self._read(self._path("outputs", name), T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
        last = out.agg(F.max("batch_id").alias("b"))
        return out.join(F.broadcast(last), F.col("batch_id") == F.col("b")).select(*schema.fieldNames())

    def page(self) -> DataFrame:
        return self.final_state().select(*M.PAGE_COLUMNS)

    def title_repeats(self) -> DataFrame:
        """Repeated (namespace, title) pairs in the newest state of each snapshot."""
        schema = T.StructType(
            [
                T.StructField("snapshot", T.DateType()),
                T.StructField("page_namespace", T.IntegerType()),
                T.StructField("page_title", T.StringType()),
                T.StructField("n", T.LongType()),
                T.StructField("batch_id", T.LongType()),
            ]
        )
        newest = self._read(self._path("state_log"), STATE_LOG).groupBy("snapshot").agg(F.max("batch_id").alias("batch_id"))
        return self._read(self._path("title_repeats"), schema).join(F.broadcast(newest), ["snapshot", "batch_id"], "left_semi")

    def check_titles(self) -> StreamingRefresh:
        """Raise :class:`~linkgraph.operators.merge.KeyViolation` if a title is repeated now that all rows have landed."""
        if found := self.title_repeats().limit(5).collect():
            shown = ", ".join(f"{r.snapshot}: ({r.page_namespace}, {r.page_title!r}) x{r.n}" for r in found)
            raise M.KeyViolation(f"repeated (namespace, title): {shown}")
        return self

    def links(self) -> DataFrame:
        parts = [
            self.kept(kind).select(F.lit(label).alias("link_kind"), "src", "namespace", "target")
            for kind, label in LINK_KINDS.items()
        ]
        return parts[0].unionByName(parts[1])


def _changed_pages(before: DataFrame, after: DataFrame) -> DataFrame:
    """Pages whose row differs between two states, with the old namespace and title as _ns, _title."""
    old = before.select(
        "page_id",
        F.col("page_namespace").alias("_ns"),
        F.col("page_title").alias("_title"),
        F.col("page_touched").alias("_touched"),
    )
    same = (
        F.col("_ns").eqNullSafe(F.col("page_namespace"))
        & F.col("_title").eqNullSafe(F.col("page_title"))
        & F.col("_touched").eqNullSafe(F.col("page_touched"))
    )
    return old.join(after, "page_id", "full_outer").where(~same)


def run_streaming_refresh(spark: SparkSession, rows: DataFrame, state_dir: str) -> StreamingRefresh:
    """Run a finite stream of landed rows (see :func:`as_rows`) through the refresh, to completion."""
    use_utc(spark)
    refresh = StreamingRefresh(spark, state_dir)
    query = (
        rows.writeStream.foreachBatch(refresh.process)
        .option("checkpointLocation", f"{state_dir}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return refresh


SIZES = T.StructType([T.StructField("category", T.StringType()), T.StructField("size", T.LongType())])
SCORES = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("page_behind", T.LongType())])
