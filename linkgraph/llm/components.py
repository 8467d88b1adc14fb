"""Connected components of a link table by alternating large-star and small-star steps.

Each step points nodes at smaller ones (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014); the links never outnumber those given, and a group
of any size is only ever aggregated to its minimum, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.session import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (node, component) for each linked node but a component's smallest, which is its name.

    Links of a node to itself and links with a null end say nothing and are left out.
    """
    links = materialize(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    size = _measure(links)
    while size[0]:
        links = materialize(_small_star(_large_star(links)))
        before, size = size, _measure(links)
        if size == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _measure(links: DataFrame) -> tuple:
    """Any step that changes the links lowers their number or the sum of their ends."""
    return tuple(links.agg(F.count("*"), F.sum(F.col("high").cast("decimal(20,0)") + F.col("low"))).first())


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Point the larger neighbours of each node at the smallest node it knows."""
    return (
        links.join(_smallest(links), F.col("low") == F.col("node"), "left")
        .select("high", F.coalesce("least", "low").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    best = _smallest(links)
    others = (
        links.join(best, F.col("high") == F.col("node"))
        .where(F.col("low") != F.col("least"))
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
    )
    return best.select(F.col("node").alias("high"), F.col("least").alias("low")).union(others).distinct()
