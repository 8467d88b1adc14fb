"""Maintenance reports over the merged link graph.

Counts per link target are aggregated on the links alone, before any join:
merged links are distinct (source, namespace, title) triples, so the number of
rows per target is the number of distinct sources, and the partial aggregation
collapses a popular target map-side.  Only the per-target counts (one row per
target) are then joined to the page table, which is not skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.outdatedness import resolve_links

TARGET = ["pl_namespace", "pl_title"]


def target_counts(pagelinks: DataFrame) -> DataFrame:
    """DF[pl_namespace, pl_title, n_sources]: distinct sources per named target."""
    return pagelinks.groupBy(*TARGET).agg(F.count(F.lit(1)).alias("n_sources"))


def _page_as_target(page: DataFrame) -> DataFrame:
    return page.select(
        "page_id",
        F.col("page_namespace").alias("pl_namespace"),
        F.col("page_title").alias("pl_title"),
        "page_namespace",
        "page_title",
    )


def page_in_degree(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Pages that resolved links point at, with their distinct linking sources."""
    return target_counts(pagelinks).join(_page_as_target(page), TARGET).select(
        "page_id", "page_namespace", "page_title", "n_sources"
    )


def wanted_pages(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Link targets that no page has, by distinct linking sources."""
    titles = page.select(F.col("page_namespace").alias("pl_namespace"), F.col("page_title").alias("pl_title"))
    return target_counts(pagelinks).join(titles, TARGET, "left_anti")


def self_links(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Pages that link to their own (namespace, title)."""
    own = page.select(
        F.col("page_id").alias("pl_from"),
        F.col("page_namespace").alias("pl_namespace"),
        F.col("page_title").alias("pl_title"),
    )
    return pagelinks.join(own, ["pl_from", *TARGET], "left_semi").select(
        F.col("pl_from").alias("page_id"),
        F.col("pl_namespace").alias("page_namespace"),
        F.col("pl_title").alias("page_title"),
    )


def unreferenced_pages(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Pages no other page's merged link resolves to (a self link does not count)."""
    counts = target_counts(pagelinks)
    selfs = self_links(page, pagelinks).select("page_id", F.lit(1).alias("_self"))
    rows = (
        _page_as_target(page)
        .join(counts, TARGET, "left")
        .join(selfs, "page_id", "left")
        .where((F.coalesce("n_sources", F.lit(0)) - F.coalesce("_self", F.lit(0))) == 0)
    )
    return rows.select("page_id", "page_namespace", "page_title")


def page_out_degree(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Merged links per source page, split into resolved and dangling."""
    flagged = resolve_links(pagelinks, page, how="left")
    return (
        flagged.groupBy(F.col("pl_from").alias("page_id"))
        .agg(
            F.count(F.lit(1)).alias("n_links"),
            F.count("target_id").alias("n_resolved"),
        )
        .withColumn("n_dangling", F.col("n_links") - F.col("n_resolved"))
    )


def cross_namespace_links(
    page: DataFrame, pagelinks: DataFrame, namespaces: DataFrame
) -> DataFrame:
    """Resolved links counted by source and target namespace, with names.

    Links are resolved and counted per (source, target namespace) first; the
    source namespace is attached to those partial counts.  ``namespaces`` is a
    fixed list of a dozen rows and is broadcast.
    """
    resolved = resolve_links(pagelinks, page)
    per_source = resolved.groupBy("pl_from", F.col("pl_namespace").alias("to_ns")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    sources = page.select(F.col("page_id").alias("pl_from"), F.col("page_namespace").alias("from_ns"))
    pairs = per_source.join(sources, "pl_from").groupBy("from_ns", "to_ns").agg(F.sum("_n").alias("n_links"))
    names = F.broadcast(namespaces.select("ns_id", "ns_name"))
    from_names = names.select(F.col("ns_id").alias("from_ns"), F.col("ns_name").alias("from_name"))
    to_names = names.select(F.col("ns_id").alias("to_ns"), F.col("ns_name").alias("to_name"))
    return (
        pairs.join(from_names, "from_ns", "left")
        .join(to_names, "to_ns", "left")
        .select(
            F.col("from_ns").cast("int"),
            F.col("to_ns").cast("int"),
            "from_name",
            "to_name",
            F.col("n_links").cast("bigint"),
        )
    )


def link_target_skew(pagelinks: DataFrame, k: int = 64) -> DataFrame:
    """The ``k`` most linked targets of the merged links and their share of all links.

    A share far above ``1 / partitions`` marks a target whose links adaptive
    execution has to split over several tasks.
    """
    total = pagelinks.count()
    top = target_counts(pagelinks).orderBy(F.col("n_sources").desc(), *TARGET).limit(k)
    return top.select(
        *TARGET,
        F.col("n_sources").alias("n_links"),
        (F.col("n_sources") / F.lit(max(total, 1))).cast("double").alias("share"),
    )
