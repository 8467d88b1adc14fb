"""Keeping a warehouse small: fold monthly parts together and remove what no kept run needs."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.plans import refresh as R
from linkgraph.sources.folders import list_folders, new_folder, remove_own
from linkgraph.sources.tables import for_lookups, write_table


def _fold(spark: SparkSession, warehouse: str, run: R.Run) -> str:
    """The link tables of a run as one new part."""
    part = new_folder(f"{warehouse}/parts", f"{run.snapshot.isoformat()}-whole")
    write_table(R.read_links(spark, run.parts), f"{part}/pagelinks")
    write_table(spark.createDataFrame([], R.TITLES), f"{part}/moved_titles")
    write_table(for_lookups(R.read_members(spark, run.parts), "cl_to", "cl_from"), f"{part}/categorylinks")
    return part


def unneeded_folders(spark: SparkSession, warehouse: str) -> list[str]:
    """Folders of runs and parts that the newest publication doesn't name.

    Parts that the publication before it reads for the same runs stay too, since
    queries that began on it may not have finished.
    """
    *before, runs = [[], *R.publications(spark, warehouse)]
    kept = {r.snapshot for r in runs}
    needed = {path for r in runs for path in (r.path, *r.parts)}
    needed |= {part for r in (before[-1] if before else []) if r.snapshot in kept for part in r.parts}
    return [path for kind in ("runs", "parts") for path in list_folders(spark, f"{warehouse}/{kind}") if path not in needed]


def maintain_warehouse(spark: SparkSession, warehouse: str, keep: int = 2) -> list[str]:
    """Keep the newest `keep` runs, with the parts of the oldest of them folded into one.

    Tables of the kept runs keep their rows and stay readable all the time, and the
    next refresh goes on from the newest run.  Folders that are no longer needed,
    leftovers of failed refreshes included, are removed if this process made them;
    the others are returned, for whoever owns the storage to remove.  No refresh may
    run at the same time, since its unpublished folders would count as leftovers.
    """
    if keep < 1:
        raise ValueError("at least one run must be kept")
    published = R.published_runs(spark, warehouse)
    kept = published[-keep:]
    if kept and len(kept[0].parts) > 1:
        whole, folded = _fold(spark, warehouse, kept[0]), len(kept[0].parts)
        kept = [replace(r, parts=(whole, *r.parts[folded:])) for r in kept]
    if kept != published:
        R.publish(spark, warehouse, kept)
    return remove_own(spark, unneeded_folders(spark, warehouse))


def table_sizes(spark: SparkSession, warehouse: str) -> DataFrame:
    """DF[snapshot, table_name, n_rows]: the rows of every production table of every published run."""
    counts = [
        R.read_run(spark, run, table).agg(F.count("*").alias("n_rows")).select(
            F.lit(run.snapshot).alias("snapshot"), F.lit(table).alias("table_name"), "n_rows"
        )
        for run in R.published_runs(spark, warehouse) for table in R.PRODUCTION
    ]
    return reduce(DataFrame.unionByName, counts, spark.createDataFrame([], "snapshot date, table_name string, n_rows bigint"))
