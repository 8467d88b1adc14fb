"""Monthly refresh of many wikis from their dump files.

Every run takes one snapshot of all wikis that are due: the wiki is a key column of every
join, and tables are partitioned by it.  Layout of a warehouse folder::

    <warehouse>/dumps/<id>/page, /pagelinks, /categorylinks   typed rows of newly landed files
                          /quarantine_lines                   rejected INSERT lines
    <warehouse>/files                                 ledger, one row per dump file taken in
    <warehouse>/runs/<snapshot>-<id>/quarantine_page  rejected page rows
                                    /page             page tables of the wikis it refreshed
                                    /pagelinks, /categorylinks            rows the run added
                                    /pageoutdatedness, /categoryoutdated  of the same wikis
                                    /refused_titles   pages that would share a title
                                    /absorbed         new ids whose title a page has already
    <warehouse>/published                             one row per wiki and snapshot

Each file is parsed once, whenever it lands.  What is due is decided for each wiki by itself:
its snapshots that the log doesn't have yet, or has with fewer files.  A run counts once the
log names it; the log gets all its rows in one file, last.  A refresh that stops half way
goes on from the ledger and the log.  A wiki whose snapshot is refused keeps the tables it
had, and the log says why.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators import merge as M
from linkgraph.operators import outdatedness as O
from linkgraph.operators import staging as S
from linkgraph.plans.dump_refresh import stage_dump_pages
from linkgraph.plans.warehouse import Warehouse
from linkgraph.session import materialize, use_utc
from linkgraph.sources import dump as D
from linkgraph.sources.folders import new_folder
from linkgraph.sources.tables import read_if_there, write_table

WIKI = ["wiki"]
TABLES = list(D.DUMP_COLUMNS)
FILES = "dump_file string, wiki string, snapshot date, table_name string, landed boolean, n_rows bigint, n_rejected_lines bigint, folder string"
LOG = "wiki string, snapshot date, n_files bigint, run_path string, refused string"
STATE = "wiki string, page_id bigint, page_namespace int, page_title string, page_touched timestamp, first_snapshot date"
LINKS = "wiki string, pl_from bigint, pl_namespace int, pl_title string"
MEMBERS = "wiki string, cl_from bigint, cl_to string"
RANKING = "wiki string, category string, page_id bigint, page_namespace int, page_title string, page_outdatedness bigint"
REFUSED = "wiki string, page_namespace int, page_title string, page_id bigint"
ABSORBED = "wiki string, new_id bigint, kept_id bigint, page_namespace int, page_title string, page_touched timestamp"


def refresh_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each wiki's snapshots: the run that applied one, or why it was refused.

    Reasons are 'missing_file', 'repeated_title' and 'superseded': its last file came after a later snapshot was applied.
    """
    log = read_if_there(spark, f"{warehouse}/published", LOG)
    newest = F.max_by(F.struct("run_path", "refused"), "n_files").alias("r")
    return log.groupBy("wiki", "snapshot").agg(newest, F.max("n_files").alias("n_files")).select("wiki", "snapshot", "n_files", "r.*")


def file_ledger(spark: SparkSession, warehouse: str) -> DataFrame:
    """The dump files taken in so far, with what they held."""
    return read_if_there(spark, f"{warehouse}/files", FILES)


def _read(spark: SparkSession, folders: list[str], table: str, schema: str) -> DataFrame:
    parts = [spark.read.schema(schema).parquet(f"{folder}/{table}") for folder in folders]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def read_runs(spark: SparkSession, warehouse: str, table: str, schema: str) -> DataFrame:
    """`table` as every logged run wrote it, with the run's snapshot."""
    out = spark.createDataFrame([], f"snapshot date, {schema}")
    for r in read_if_there(spark, f"{warehouse}/published", LOG).where("run_path is not null").select("snapshot", "run_path").distinct().collect():
        out = out.unionByName(_read(spark, [r.run_path], table, schema).withColumn("snapshot", F.lit(r.snapshot)))
    return out


def take_in_files(spark: SparkSession, folder: str, warehouse: str) -> None:
    """Parse the dump files below `folder` that the ledger doesn't have, and add them to it."""
    files = D.dump_files(spark, folder).where(F.col("table_name").isin(TABLES) & F.col("snapshot").isNotNull())
    new = materialize(files.join(file_ledger(spark, warehouse), "dump_file", "left_anti"))
    paths = [r.path for r in new.select("path").collect()]  # three files a month for each wiki
    if not paths:
        return
    lines, staged = D.unpack_dump_files(spark, paths), new_folder(f"{warehouse}/dumps", "staged")
    rows = {
        table: write_table(D.tuple_rows(lines.where(F.col("table_name") == table).drop("table_name"), table), f"{staged}/{table}", "wiki")
        for table in TABLES
    }
    held = reduce(DataFrame.union, [r.select("dump_file", "line_no", "reason") for r in rows.values()])
    write_table(held.where("reason is not null"), f"{staged}/quarantine_lines")
    counts = held.groupBy("dump_file").agg(F.count_if(F.isnull("reason")).alias("n_rows"), F.count("reason").alias("n_rejected_lines"))
    landed = lines.select("dump_file").distinct().withColumn("landed", F.lit(True))
    ledger = new.drop("path").distinct().join(counts, "dump_file", "left").join(landed, "dump_file", "left").select(
        "dump_file", "wiki", "snapshot", "table_name", F.coalesce("landed", F.lit(False)).alias("landed"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_rejected_lines", F.lit(0)).alias("n_rejected_lines"),
        F.lit(staged).alias("folder"),
    )
    ledger.coalesce(1).write.mode("append").parquet(f"{warehouse}/files")


def _due(spark: SparkSession, warehouse: str) -> DataFrame:
    """DF[wiki, snapshot, n_files, late]: snapshots with files that no logged refresh has seen; late if a later one is applied."""
    landed = file_ledger(spark, warehouse).groupBy("wiki", "snapshot").agg(F.count_if("landed").alias("n_files"))
    log = refresh_log(spark, warehouse)
    last = log.where("refused is null").groupBy("wiki").agg(F.max("snapshot").alias("last"))
    unseen = landed.join(log, ["wiki", "snapshot", "n_files"], "left_anti").join(last, "wiki", "left")
    return unseen.select("wiki", "snapshot", "n_files", F.coalesce(F.col("last") >= F.col("snapshot"), F.lit(False)).alias("late"))


def _page_tables(spark: SparkSession, warehouse: str, wikis: DataFrame) -> DataFrame:
    """The page table of each of `wikis`, from the run that refreshed it last."""
    applied = refresh_log(spark, warehouse).where("refused is null").join(wikis, "wiki", "left_semi")
    newest = materialize(applied.groupBy("wiki").agg(F.max_by("run_path", "snapshot").alias("run_path")))
    out = spark.createDataFrame([], STATE)
    for r in newest.select("run_path").distinct().collect():
        own = newest.where(F.col("run_path") == r.run_path)
        out = out.unionByName(_read(spark, [r.run_path], "page", STATE).join(F.broadcast(own), "wiki", "left_semi"))
    return out


def _apply(spark: SparkSession, warehouse: str, wikis: DataFrame, run: str, snapshot, n: int) -> DataFrame:
    """Write one run over the complete snapshots of `wikis` and return the wikis it refused for repeated titles."""
    at = file_ledger(spark, warehouse).where(F.col("snapshot") == F.lit(snapshot)).join(wikis, "wiki", "left_semi")
    folders = [r.folder for r in at.select("folder").distinct().collect()]

    def staged(table: str) -> DataFrame:
        rows = D.accepted_rows(_read(spark, folders, table, D.tuple_schema(table)))
        return rows.where(F.col("snapshot") == F.lit(snapshot)).join(F.broadcast(wikis), "wiki", "left_semi")

    pages = staged("page")
    write_table(pages.withColumn("reason", S.page_rejection_reason()).where("reason is not null"), f"{run}/quarantine_page", "wiki")
    before = _page_tables(spark, warehouse, wikis)
    merged, absorbed = M.apply_snapshot(before, stage_dump_pages(pages).drop("snapshot"), snapshot, scope=WIKI)
    merged = materialize(merged)
    title = [*WIKI, *M.TITLE_KEY]
    repeated = merged.join(M.key_violations(merged, title).drop("n"), title, "left_semi")
    refused_titles = write_table(repeated.select("wiki", *M.TITLE_KEY, "page_id"), f"{run}/refused_titles", "wiki")
    refused = refused_titles.select("wiki").distinct()
    write_table(absorbed.join(refused, "wiki", "left_anti"), f"{run}/absorbed", "wiki")
    page = write_table(merged.join(refused, "wiki", "left_anti"), f"{run}/page", "wiki")

    applied = wikis.join(refused, "wiki", "left_anti")
    log = refresh_log(spark, warehouse).where("refused is null").join(applied, "wiki", "left_semi")
    earlier = [r.run_path for r in log.select("run_path").distinct().collect()]

    def added(table: str, valid, source: str, key: list[str], schema: str) -> DataFrame:
        known = page.select("wiki", F.col("page_id").alias(source))
        new = staged(table).where(valid).join(known, ["wiki", source], "left_semi").select("wiki", *key).distinct()
        past = _read(spark, earlier, table, schema).join(F.broadcast(applied), "wiki", "left_semi")
        return past.unionByName(write_table(new.join(past, ["wiki", *key], "left_anti"), f"{run}/{table}", "wiki").select(*past.columns))

    links = added("pagelinks", S.link_is_valid(), "pl_from", S.LINK_KEY, LINKS)
    members = added("categorylinks", S.membership_is_valid(), "cl_from", S.MEMBERSHIP_KEY, MEMBERS)
    scores = write_table(O.page_outdatedness(page, links, scope=WIKI), f"{run}/pageoutdatedness", "wiki")
    write_table(O.category_outdated_per_scope(page, members, scores, WIKI, n=n), f"{run}/categoryoutdated", "wiki")
    return refused


def refresh_from_dump_files(spark: SparkSession, folder: str, warehouse: str, n: int = 10) -> DataFrame:
    """Take in every new dump below `folder` and merge it into its wiki's tables, snapshot by snapshot.

    Returns the published rankings: wiki, snapshot and the columns of the category ranking.
    A snapshot needs the page, pagelinks and categorylinks dump of its wiki; it waits for the
    one that is missing until a later snapshot of the wiki is applied.
    """
    use_utc(spark)
    take_in_files(spark, folder, warehouse)
    due = materialize(_due(spark, warehouse))
    for snapshot in sorted(r.snapshot for r in due.select("snapshot").distinct().collect()):
        now, run, refused = due.where(F.col("snapshot") == F.lit(snapshot)), None, spark.createDataFrame([], "wiki string")
        complete = now.where((F.col("n_files") == len(TABLES)) & ~F.col("late")).select("wiki")
        if not complete.isEmpty():
            run = new_folder(f"{warehouse}/runs", str(snapshot))
            refused = _apply(spark, warehouse, complete, run, snapshot, n)
        reason = (
            F.when(F.col("n_files") < len(TABLES), "missing_file").when(F.col("late"), "superseded").when(F.col("_refused"), "repeated_title")
        )
        log = now.join(refused.withColumn("_refused", F.lit(True)), "wiki", "left").select(
            "wiki", "snapshot", "n_files", F.lit(run).cast("string").alias("run_path"), reason.alias("refused")
        )
        log.coalesce(1).write.mode("append").parquet(f"{warehouse}/published")
    return read_runs(spark, warehouse, "categoryoutdated", RANKING).select("wiki", "snapshot", *O.RANKING_COLUMNS)


def load_ledger(spark: SparkSession, warehouse: str) -> DataFrame:
    """DF[wiki, snapshot, table_name, landed, n_rows, n_rejected_lines, outcome]: what came of every dump, also of missing ones.

    The outcome is that of the wiki's snapshot: 'applied' or the reason it was refused for.
    """
    log = refresh_log(spark, warehouse).select("wiki", "snapshot", F.coalesce("refused", F.lit("applied")).alias("outcome"))
    expected = log.withColumn("table_name", F.explode(F.array(*map(F.lit, TABLES))))
    found = expected.join(file_ledger(spark, warehouse).drop("dump_file", "folder"), ["wiki", "snapshot", "table_name"], "left")
    return found.select(
        "wiki", "snapshot", "table_name", F.coalesce("landed", F.lit(False)).alias("landed"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_rejected_lines", F.lit(0)).alias("n_rejected_lines"), "outcome",
    )


def absorbed_title_ties(spark: SparkSession, warehouse: str) -> DataFrame:
    """Pages whose title several new ids of one snapshot carried, with the touch time taken from them."""
    return (
        read_runs(spark, warehouse, "absorbed", ABSORBED)
        .groupBy("wiki", "snapshot", F.col("kept_id").alias("page_id"), *M.TITLE_KEY)
        .agg(F.count("*").alias("n_new_ids"), F.max("page_touched").alias("page_touched"))
        .where("n_new_ids > 1")
    )


def refused_titles(spark: SparkSession, warehouse: str) -> DataFrame:
    """The pages that would have shared a title in each refused snapshot."""
    return read_runs(spark, warehouse, "refused_titles", REFUSED)


def refresh_failures(spark: SparkSession, warehouse: str, dump_lines: DataFrame, wiki_page: DataFrame) -> DataFrame:
    """Every load refused for pages that would share a title, with those pages.

    Covers the dump warehouse, loads of `dump_lines` into empty tables, and the first
    snapshot at which merging `wiki_page` stops.
    """
    title = M.TITLE_KEY
    loaded = materialize(stage_dump_pages(D.staged_rows(D.parse_insert_lines(dump_lines), "page")))
    scope = ["wiki", "snapshot", *title]
    from_lines = loaded.join(M.key_violations(loaded, scope).drop("n"), scope, "left_semi")
    steps = Warehouse(spark, wiki_page, check_keys=False).page_merge.steps
    stopped = next((s for s in steps if not M.find_title_repeats(s.state).isEmpty()), None)
    found = [("monthly_dump_lines", refused_titles(spark, warehouse)), ("dump_lines", from_lines)]
    if stopped:
        pages = stopped.state.join(M.find_title_repeats(stopped.state).drop("n"), title, "left_semi")
        found.append(("wiki_page", pages.select(F.lit(None).cast("string").alias("wiki"), F.lit(stopped.snapshot).alias("snapshot"), "*")))
    parts = [df.select(F.lit(source).alias("source"), "wiki", "snapshot", *title, "page_id") for source, df in found]
    return reduce(DataFrame.unionByName, parts)
