"""How important pages are by the links leading to them, directly and through other pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.session import materialize

FOLLOW = 0.85
#: Ranks are final when no page's changes by more than this share in one round; each later round changes less.
SETTLED = 1e-4
LINKS_PER_TASK = 1_000_000


def links_by_source(gaps: DataFrame) -> DataFrame:
    """DF[page_id, target_id]: distinct links other than self links, kept dealt out and sorted by source.

    A join on `page_id` then moves only its other side, however often it is repeated.
    """
    linked = gaps.where("pl_from <> target_id").select(F.col("pl_from").alias("page_id"), "target_id")
    n_tasks = max(gaps.sparkSession.sparkContext.defaultParallelism, linked.count() // LINKS_PER_TASK)
    return linked.repartition(n_tasks, "page_id").distinct().sortWithinPartitions("page_id").persist()


def page_importance(page: DataFrame, gaps: DataFrame) -> DataFrame:
    """DF[page_id, n_links, rank]: PageRank over resolved links other than self links.

    ``gaps`` is DF[pl_from, target_id, ...], one row per resolved link.  Pages
    without links pass their rank on to all pages alike, so ranks sum to 1.
    """
    links = links_by_source(gaps)
    n_links = links.groupBy("page_id").agg(F.count("*").alias("n_links"))
    n = page.count()
    ranks = materialize(
        page.select("page_id").join(n_links, "page_id", "left")
        .select("page_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.lit(1.0 / max(n, 1)).alias("rank"))
    )
    change = 1.0
    unlinked = F.sum(F.when(F.col("n_links") == 0, F.col("rank"))).alias("unlinked")
    spread = ranks.agg(unlinked).first().unlinked or 0.0
    while n and change > SETTLED:
        given = links.join(ranks.where("n_links > 0"), "page_id").groupBy(F.col("target_id").alias("page_id")).agg(
            F.sum(F.col("rank") / F.col("n_links")).alias("given")
        )
        rank = (1 - FOLLOW) / n + FOLLOW * (F.coalesce("given", F.lit(0.0)) + spread / n)
        ranks = materialize(
            ranks.withColumnRenamed("rank", "before").join(given, "page_id", "left")
            .select("page_id", "n_links", rank.alias("rank"), "before")
        )
        seen = ranks.agg(unlinked, F.max(F.abs(F.col("rank") / F.col("before") - 1)).alias("change")).first()
        spread, change = seen.unlinked or 0.0, seen.change
        ranks = ranks.drop("before")
    links.unpersist()
    return ranks
