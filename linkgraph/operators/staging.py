"""Validation and staging of landed snapshot rows.

A landed page row is valid when namespace, title and touch time are present,
the title fits in 255 UTF-8 bytes and the touch time is a real UTC date-time.
Rows that fail are quarantined with the first reason that applies; of the valid
rows of one snapshot sharing an id, the latest touch time wins, then the latest
landing time, then the greatest title.  Links and memberships need a target or
category name of at most 255 bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.functions.text import fits_title, text_columns
from linkgraph.functions.time import parse_touched, touched_is_valid

PAGE_FIELDS = ["page_id", "snapshot", "page_namespace", "page_title", "page_touched"]
STAGED_PAGE_COLUMNS = ["snapshot", "page_id", "page_namespace", "page_title", "page_touched"]
LINK_KEY = ["pl_from", "pl_namespace", "pl_title"]
MEMBERSHIP_KEY = ["cl_from", "cl_to"]


def page_rejection_reason() -> Column:
    """First reason a landed page row breaks the production schema, else null."""
    missing = (
        F.col("page_namespace").isNull() | F.col("page_title").isNull() | F.col("page_touched").isNull()
    )
    return (
        F.when(missing, F.lit("null_field"))
        .when(~fits_title("page_title"), F.lit("title_too_long"))
        .when(~touched_is_valid("page_touched"), F.lit("bad_touched"))
    )


def page_is_valid() -> Column:
    return page_rejection_reason().isNull()


def conform_pages(wiki_page: DataFrame) -> DataFrame:
    """Quarantine: one row per distinct landed page row that is rejected, with its reason."""
    return (
        text_columns(wiki_page).distinct()
        .withColumn("reason", page_rejection_reason())
        .where(F.col("reason").isNotNull())
        .select(
            F.col("page_id").cast("bigint"),
            "snapshot",
            F.col("page_namespace").cast("int"),
            "page_title",
            "page_touched",
            "reason",
        )
    )


def valid_page_rows(wiki_page: DataFrame) -> DataFrame:
    """Valid landed page rows with the parsed touch time, copies included."""
    return text_columns(wiki_page).where(page_is_valid()).select(
        "snapshot",
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("page_namespace").cast("int").alias("page_namespace"),
        "page_title",
        F.col("page_touched").alias("touched_text"),
        parse_touched("page_touched").alias("page_touched"),
        "loaded_at",
    )


def stage_pages(wiki_page: DataFrame) -> DataFrame:
    """One row per snapshot and page id: the winning valid row.

    DF[snapshot, page_id, page_namespace, page_title, page_touched].  The
    winner is picked with a ``max`` over a struct, aggregated partially per id.
    """
    best = F.max(F.struct("page_touched", "loaded_at", "page_title", "page_namespace")).alias("_w")
    return (
        valid_page_rows(wiki_page)
        .groupBy("snapshot", "page_id")
        .agg(best)
        .select(
            "snapshot",
            "page_id",
            F.col("_w.page_namespace").alias("page_namespace"),
            F.col("_w.page_title").alias("page_title"),
            F.col("_w.page_touched").alias("page_touched"),
        )
    )


def page_key_violations(wiki_page: DataFrame) -> DataFrame:
    """Repeated keys among each snapshot's distinct landed page rows.

    ``page_id`` rows: an id carried by two or more distinct rows.  ``title``
    rows: a (namespace, title) carried by two or more distinct ids.
    """
    rows = wiki_page.distinct().select(
        "snapshot", F.col("page_id").cast("bigint").alias("page_id"),
        F.col("page_namespace").cast("int").alias("page_namespace"), "page_title",
    )
    by_id = (
        rows.groupBy("snapshot", "page_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(
            "snapshot", F.lit("page_id").alias("key_kind"), "page_id",
            F.lit(None).cast("int").alias("page_namespace"), F.lit(None).cast("string").alias("page_title"), "n",
        )
    )
    by_title = (
        rows.where(F.col("page_namespace").isNotNull() & F.col("page_title").isNotNull())
        .select("snapshot", "page_namespace", "page_title", "page_id")
        .distinct()
        .groupBy("snapshot", "page_namespace", "page_title")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(
            "snapshot", F.lit("title").alias("key_kind"), F.lit(None).cast("bigint").alias("page_id"),
            "page_namespace", "page_title", "n",
        )
    )
    return by_id.unionByName(by_title)


def staged_link_rows(wiki_pagelinks: DataFrame) -> DataFrame:
    """Valid landed links, copies included: DF[snapshot, pl_from, pl_namespace, pl_title]."""
    return text_columns(wiki_pagelinks).where(fits_title("pl_title")).select(
        "snapshot",
        F.col("pl_from").cast("bigint").alias("pl_from"),
        F.col("pl_namespace").cast("int").alias("pl_namespace"),
        "pl_title",
    )


def staged_membership_rows(wiki_categorylinks: DataFrame) -> DataFrame:
    """Valid landed memberships, copies included: DF[snapshot, cl_from, cl_to]."""
    return text_columns(wiki_categorylinks).where(fits_title("cl_to")).select(
        "snapshot", F.col("cl_from").cast("bigint").alias("cl_from"), "cl_to"
    )


def link_is_valid() -> Column:
    return fits_title("pl_title")


def membership_is_valid() -> Column:
    return fits_title("cl_to")
