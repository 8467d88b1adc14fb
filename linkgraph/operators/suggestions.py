"""Proposals for pages without categories and for lookups that found nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.functions.text import fold_title
from linkgraph.operators import outdatedness as O


def category_suggestions(page: DataFrame, resolved_links: DataFrame, categorylinks: DataFrame, k: int = 3) -> DataFrame:
    """Up to `k` categories for each page that has none, by the pages it is linked with.

    A category counts the more, the more of these pages are in it and the fewer
    pages it has altogether.
    """
    n_pages = page.count()
    members = categorylinks.where("cl_to != ''")
    alone = page.select("page_id").join(members.select(F.col("cl_from").alias("page_id")), "page_id", "left_anti")
    links = resolved_links.where("target_id is not null and target_id != pl_from")
    both = links.select(F.col("pl_from").alias("page_id"), F.col("target_id").alias("cl_from")).union(links.select("target_id", "pl_from"))
    neighbours = both.join(alone, "page_id", "left_semi").distinct()
    found = neighbours.join(members, "cl_from").groupBy("page_id", F.col("cl_to").alias("category")).agg(F.count("*").alias("n_neighbours"))
    scored = found.join(O.category_sizes(members), "category").withColumn("score", F.col("n_neighbours") * F.log(n_pages / F.col("size")))
    best = Window.partitionBy("page_id").orderBy(F.col("score").desc(), "category")
    placed = scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    return placed.select("page_id", "position", "category", "n_neighbours", "score")


def missed_lookup_causes(answers: DataFrame, categorylinks: DataFrame, outdatedness: DataFrame, ranking: DataFrame) -> DataFrame:
    """Why each requested text found nothing, and the category it most likely means.

    Causes: 'spelling' (the published ranking has that category), 'outside_ranking',
    'unscored' (none of its members has a score) and 'unknown'.
    """
    missed = answers.where("not found").groupBy("category").agg(F.count("*").alias("n_requests")).withColumn("plain", fold_title("category"))
    named = O.category_sizes(categorylinks).withColumn("plain", fold_title("category")).where("plain != ''")
    meant = named.join(missed, "plain", "left_semi").groupBy("plain").agg(
        F.min(F.struct(-F.col("size"), "category"))["category"].alias("meant_category")
    )
    winners = O.category_winners(categorylinks, outdatedness).select(
        F.col("category").alias("meant_category"), "page_id", F.col("page_behind").alias("page_outdatedness")
    )
    published = F.broadcast(ranking.select(F.col("category").alias("meant_category"), F.lit(True).alias("published")))
    known = missed.join(meant, "plain", "left").join(winners, "meant_category", "left").join(published, "meant_category", "left")
    cause = (
        F.when(F.isnull("meant_category"), "unknown").when(F.col("published"), "spelling")
        .when(F.col("page_id").isNotNull(), "outside_ranking").otherwise("unscored")
    )
    return known.select("category", "n_requests", cause.alias("cause"), "meant_category", "page_id", "page_outdatedness")
