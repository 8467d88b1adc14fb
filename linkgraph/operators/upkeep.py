"""Keeping scores and winners up to date: only what a refresh touched is computed again.

A refresh alters some pages and brings some links and memberships.  From these follow the
sources whose score can differ, and from the scores that do differ, the categories whose
winner can.  Everything else is carried over from the refresh before.

Stored links name the page they lead to.  They are joined to the titles again only where a
title changed hands: a page took it, left it or came with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.operators import outdatedness as O
from linkgraph.operators.merge import TITLE_KEY

LINK_TITLE = ["pl_namespace", "pl_title"]


def changed_pages(before: DataFrame, after: DataFrame) -> DataFrame:
    """DF[page_id, old_title, new_title, old_touched, new_touched]: pages added or altered; old values are null for new pages."""
    old, new = (
        state.select("page_id", F.struct(*TITLE_KEY).alias(f"{age}_title"), F.col("page_touched").alias(f"{age}_touched"))
        for age, state in (("old", before), ("new", after))
    )
    same = F.col("old_title").eqNullSafe(F.col("new_title")) & F.col("old_touched").eqNullSafe(F.col("new_touched"))
    return new.join(old, "page_id", "left").where(~same)


def titles_that_moved(changes: DataFrame) -> DataFrame:
    """DF[pl_namespace, pl_title]: titles that a page took or left."""
    moved = changes.where(~F.col("old_title").eqNullSafe(F.col("new_title")))
    titles = moved.select(F.explode(F.array("old_title", "new_title")).alias("t")).where("t is not null")
    return titles.select(F.col("t.page_namespace").alias("pl_namespace"), F.col("t.page_title").alias("pl_title")).distinct()


def link_targets(links: DataFrame, page: DataFrame) -> DataFrame:
    """Each link with the id of the page it leads to, null if there is none."""
    return O.resolve_links(links, page, how="left").drop("target_touched")


def affected_sources(changes: DataFrame, links: DataFrame, renewed: DataFrame) -> DataFrame:
    """DF[pl_from]: pages whose score can differ from the one before.

    They were touched anew, have `renewed` links (new ones, or with another target), or
    link to a page that was touched anew.
    """
    touched = changes.where(~F.col("old_touched").eqNullSafe(F.col("new_touched"))).select("page_id")
    linking = links.join(touched.withColumnRenamed("page_id", "target_id"), "target_id", "left_semi")
    return renewed.select("pl_from").union(linking.select("pl_from")).union(touched).distinct()


def changed_scores(page: DataFrame, links: DataFrame, scores: DataFrame, sources: DataFrame) -> DataFrame:
    """DF[page_id, old_page_behind, new_page_behind]: scores of `sources` that differ from `scores`; null for no score."""
    times = page.select(F.col("page_id").alias("target_id"), F.col("page_touched").alias("target_touched"))
    own = links.join(sources, "pl_from", "left_semi").join(times, "target_id")
    new = O.page_outdatedness(page, own).withColumnRenamed("page_behind", "new_page_behind")
    old = scores.join(sources.withColumnRenamed("pl_from", "page_id"), "page_id", "left_semi")
    both = old.withColumnRenamed("page_behind", "old_page_behind").join(new, "page_id", "full_outer")
    return both.where(~F.col("old_page_behind").eqNullSafe(F.col("new_page_behind"))).select("page_id", "old_page_behind", "new_page_behind")


def updated_scores(scores: DataFrame, changes: DataFrame) -> DataFrame:
    """DF[page_id, page_behind] after `changes` from :func:`changed_scores`."""
    new = changes.where("new_page_behind is not null").select("page_id", F.col("new_page_behind").alias("page_behind"))
    return scores.join(changes, "page_id", "left_anti").unionByName(new)


def updated_winners(winners: DataFrame, members: DataFrame, added: DataFrame, scores: DataFrame, changes: DataFrame) -> DataFrame:
    """DF[category, page_id, page_behind, size]: the most outdated member of each category that has a scored one.

    Only categories with `added` members or members of changed score are computed again.
    """
    rescored = members.join(changes.select(F.col("page_id").alias("cl_from")), "cl_from", "left_semi")
    touched = added.select("cl_to").union(rescored.select("cl_to")).distinct()
    again = O.category_winners(members.join(touched, "cl_to", "left_semi"), scores)
    return winners.join(touched.withColumnRenamed("cl_to", "category"), "category", "left_anti").unionByName(again)
