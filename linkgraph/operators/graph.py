"""Walks over the category graph.

A category page (namespace 14) that is a member of category ``c`` is a child
of ``c``: each such merged membership is an edge child -> parent, named by
title.  The graph has several parents per category and a few cycles.

Walks are breadth-first and iterative: each round joins the current frontier
to the edges, drops what was reached before and writes only the rest, so the
lineage stays one round deep and a lost executor recomputes one round only.
The number of rounds is the depth of the graph, not its size.  Popular parent
categories make the frontier skewed on its join key; adaptive execution splits them.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgraph.session import materialize, scratch_path
from linkgraph.sources.tables import write_table

CATEGORY_NAMESPACE = 14
ROOT_CATEGORY = "Top_level_topics"


def category_edges(page: DataFrame, categorylinks: DataFrame) -> DataFrame:
    """DF[child, parent]: distinct edges from category pages to their categories."""
    cats = page.where(F.col("page_namespace") == CATEGORY_NAMESPACE).select(
        F.col("page_id").alias("cl_from"), F.col("page_title").alias("child")
    )
    return categorylinks.join(cats, "cl_from").select("child", F.col("cl_to").alias("parent")).distinct()


def _walk(start: DataFrame, step: Callable[[DataFrame], DataFrame], distance: str, first: int) -> DataFrame:
    """What can be reached from ``start`` by repeating ``step``, with the fewest steps as column ``distance``.

    ``start`` counts as reached at distance ``first``.
    """
    spark, keys = start.sparkSession, start.columns
    folder = scratch_path(spark, "walk")
    frontier = write_table(start.distinct(), f"{folder}/{distance}={first}")
    for n in count(first + 1):
        reached = spark.read.schema(start.schema).parquet(*(f"{folder}/{distance}={i}" for i in range(first, n)))
        found = step(frontier).distinct().join(reached, keys, "left_anti")
        frontier = write_table(found.select(*keys), f"{folder}/{distance}={n}")
        if frontier.isEmpty():
            break
    fields = T.StructType([*start.schema.fields, T.StructField(distance, T.IntegerType())])
    return spark.read.schema(fields).parquet(folder)


def category_ancestors(edges: DataFrame) -> DataFrame:
    """DF[category, ancestor, distance]: every ancestor reachable by one or more edges, at the fewest edges.

    A category on a cycle is its own ancestor.
    """
    edges = materialize(edges)
    upwards = edges.select(F.col("child").alias("ancestor"), "parent")
    start = edges.select(F.col("child").alias("category"), F.col("parent").alias("ancestor"))
    return _walk(
        start,
        lambda pairs: pairs.join(upwards, "ancestor").select("category", F.col("parent").alias("ancestor")),
        "distance", 1,
    )


def distance_to(edges: DataFrame, root: str = ROOT_CATEGORY) -> DataFrame:
    """DF[category, depth]: fewest edges from each category up to ``root``; the root has depth 0."""
    edges = materialize(edges)
    start = edges.sparkSession.createDataFrame([(root,)], "category string")
    return _walk(
        start,
        lambda found: edges.join(found.withColumnRenamed("category", "parent"), "parent", "left_semi")
        .select(F.col("child").alias("category")),
        "depth", 0,
    )


def cyclic_part(edges: DataFrame) -> DataFrame:
    """The edges that can lie on a cycle: those left when categories without a parent or a child go, again and again."""
    left = materialize(edges)
    before, n = None, left.count()
    while n != before:
        parents, children = left.select(F.col("parent").alias("child")), left.select(F.col("child").alias("parent"))
        kept = left.join(parents, "child", "left_semi").join(children, "parent", "left_semi")
        left = materialize(kept.select("child", "parent"))
        before, n = n, left.count()
    return left


def category_cycles(ancestors: DataFrame) -> DataFrame:
    """Categories that reach themselves, with the shortest such walk."""
    return ancestors.where(F.col("category") == F.col("ancestor")).select(
        "category", F.col("distance").alias("cycle_length")
    )


def deep_category_sizes(categorylinks: DataFrame, ancestors: DataFrame, sizes: DataFrame) -> DataFrame:
    """Distinct member pages of each category including all its descendant categories.

    The distinct count shuffles on (category, page) first, so a large category
    is spread over many tasks before its partial counts are added.
    """
    direct = categorylinks.select(F.col("cl_to").alias("category"), "cl_from")
    inherited = direct.join(ancestors.select("category", "ancestor"), "category").select(
        F.col("ancestor").alias("category"), "cl_from"
    )
    deep = (
        direct.unionByName(inherited)
        .distinct()
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("deep_size"))
    )
    return deep.join(sizes, "category", "left").select(
        "category", F.col("deep_size").cast("bigint"), F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("direct_size")
    )
