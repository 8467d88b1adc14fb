"""Proposals for links whose target no page has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions.text import plain_title
from linkgraph.operators.linkstats import TARGET, wanted_pages
from linkgraph.operators.merge import PageMerge


def dangling_link_repairs(merge: PageMerge, page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """The page that each dangling target most likely means, and why.

    'renamed': the page that had this title last.  'spelling': the oldest page of the
    namespace whose title differs only in blanks, Unicode form or its first letter's case.
    """
    wanted = wanted_pages(page, pagelinks)
    titles = [F.col("page_namespace").alias("pl_namespace"), F.col("page_title").alias("pl_title")]
    held = None
    for step in merge.steps[:-1]:
        state = step.state.select(*titles, F.struct(F.lit(step.snapshot).alias("snapshot"), "page_id").alias("holder"))
        held = state if held is None else held.unionByName(state)
    found = wanted.withColumn("renamed", F.lit(None).cast("bigint"))
    if held is not None:
        last = held.join(wanted, TARGET, "left_semi").groupBy(*TARGET).agg(F.max("holder")["page_id"].alias("renamed"))
        found = wanted.join(last, TARGET, "left")
    alike = page.groupBy(F.col("page_namespace").alias("pl_namespace"), plain_title("page_title").alias("plain")).agg(
        F.min("page_id").alias("alike")
    )
    found = found.withColumn("plain", plain_title("pl_title")).join(alike, ["pl_namespace", "plain"], "left")
    return (
        found.withColumn("reason", F.when(F.col("renamed").isNotNull(), "renamed").otherwise("spelling"))
        .withColumn("page_id", F.coalesce("renamed", "alike"))
        .join(page.select("page_id", "page_namespace", "page_title"), "page_id")
        .select(*TARGET, "n_sources", "reason", "page_id", "page_namespace", "page_title")
    )
