"""Link resolution, outdatedness scores and category rankings.

A link names its target by (namespace, title); it resolves when a page has
exactly that pair.  The gap of a resolved link is the source's touch time minus
the target's, in whole seconds; a page's score is its largest gap, kept when
strictly positive.  Because the source time is constant per source,
``max(source - target) = source - min(target)``: the targets are aggregated per
source before the source page is joined, so that join sees one row per page
rather than one per link.

Resolution joins every link to the page table on the title, and a few popular
targets receive a large share of all links; adaptive execution splits them.  Category winners are picked by aggregation, never by a
window over a whole category, because one category can hold a large share of
all memberships.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.functions.time import epoch_seconds
from linkgraph.operators.merge import KeyViolation
from linkgraph.operators.skew import best_per_group, dense_rank_desc

SOURCE_NEWER = "source_newer"
TARGET_NEWER = "target_newer"
RANKING_COLUMNS = ["category", "page_id", "page_namespace", "page_title", "page_outdatedness"]


def page_targets(page: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """The page table keyed as a link target."""
    return page.select(
        *scope,
        F.col("page_namespace").alias("pl_namespace"),
        F.col("page_title").alias("pl_title"),
        F.col("page_id").alias("target_id"),
        F.col("page_touched").alias("target_touched"),
    )


def resolve_links(
    links: DataFrame,
    page: DataFrame,
    how: str = "inner",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Attach the target page to each link: adds target_id and target_touched.

    With ``how="left"`` dangling links are kept with null targets.  ``scope``
    names extra key columns (such as a wiki) that links and pages must share.
    Links that carry their target already, as this function gives them, aren't
    joined again.
    """
    if "target_id" in links.columns:
        return links if how == "left" else links.where("target_id is not null")
    keys = [*scope, "pl_namespace", "pl_title"]
    return links.join(page_targets(page, scope), keys, how)


def link_gaps(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Every resolvable link with its target and the signed gap source - target."""
    resolved = resolve_links(pagelinks, page)
    sources = page.select(F.col("page_id").alias("pl_from"), F.col("page_touched").alias("_src"))
    return resolved.join(sources, "pl_from").select(
        "pl_from",
        "pl_namespace",
        "pl_title",
        "target_id",
        (epoch_seconds("_src") - epoch_seconds("target_touched")).alias("gap_seconds"),
    )


def _target_extreme(
    page: DataFrame,
    pagelinks: DataFrame,
    direction: str,
    scope: Sequence[str] = (),
    with_target: bool = False,
) -> DataFrame:
    """Per source: the oldest (or newest) resolved target time, as ``_e._t``.

    A plain ``min``/``max`` of seconds is a hash aggregation; only when the
    target itself is wanted (lowest id on ties) is a struct aggregated, which
    needs a sort-based aggregation.
    """
    scope = list(scope)
    resolved = resolve_links(pagelinks, page, scope=scope)
    t = epoch_seconds("target_touched")
    if direction not in (SOURCE_NEWER, TARGET_NEWER):
        raise ValueError(f"unknown direction {direction!r}")
    if not with_target:
        extreme = F.min(t) if direction == SOURCE_NEWER else F.max(t)
        return resolved.groupBy(*scope, "pl_from").agg(F.struct(extreme.alias("_t")).alias("_e"))
    if direction == SOURCE_NEWER:
        agg = F.min(F.struct(t.alias("_t"), F.col("target_id")))
    else:
        agg = F.max(F.struct(t.alias("_t"), (-F.col("target_id")).alias("_neg")))
    return resolved.groupBy(*scope, "pl_from").agg(agg.alias("_e"))


def page_outdatedness(
    page: DataFrame,
    pagelinks: DataFrame,
    direction: str = SOURCE_NEWER,
    scope: Sequence[str] = (),
) -> DataFrame:
    """DF[page_id, page_behind]: the largest positive gap over each page's resolved links.

    ``source_newer`` (the default) scores how much newer a page is than what it
    links to; ``target_newer`` scores the reverse.  Never an absolute value.
    """
    behind = _behind(page, pagelinks, direction, scope)
    return behind.select(*scope, "page_id", "page_behind")


def _behind(
    page: DataFrame,
    pagelinks: DataFrame,
    direction: str,
    scope: Sequence[str] = (),
    with_target: bool = False,
) -> DataFrame:
    scope = list(scope)
    extreme = _target_extreme(page, pagelinks, direction, scope, with_target)
    sources = page.select(*scope, F.col("page_id").alias("pl_from"), epoch_seconds("page_touched").alias("_s"))
    gap = (F.col("_s") - F.col("_e._t")) if direction == SOURCE_NEWER else (F.col("_e._t") - F.col("_s"))
    cols = [*scope, F.col("pl_from").alias("page_id"), gap.cast("bigint").alias("page_behind")]
    if with_target:
        target = F.col("_e.target_id") if direction == SOURCE_NEWER else -F.col("_e._neg")
        cols.append(target.alias("target_id"))
    return extreme.join(sources, [*scope, "pl_from"]).select(*cols).where(F.col("page_behind") > 0)


def outdatedness_evidence(page: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """For each scored page, the target whose gap equals the score (lowest id on ties)."""
    behind = _behind(page, pagelinks, SOURCE_NEWER, with_target=True)
    targets = page.select(
        F.col("page_id").alias("target_id"),
        F.col("page_namespace").alias("target_namespace"),
        F.col("page_title").alias("target_title"),
    )
    return behind.join(targets, "target_id").select(
        "page_id", "page_behind", "target_id", "target_namespace", "target_title"
    )


def category_sizes(categorylinks: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """DF[category, size]: members per category (memberships are distinct pairs)."""
    return categorylinks.groupBy(*scope, F.col("cl_to").alias("category")).agg(F.count(F.lit(1)).alias("size"))


def scored_members(categorylinks: DataFrame, outdatedness: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """DF[category, page_id, page_behind] for members that have a score."""
    scope = list(scope)
    return categorylinks.join(
        outdatedness.select(*scope, F.col("page_id").alias("cl_from"), "page_behind"), [*scope, "cl_from"]
    ).select(*scope, F.col("cl_to").alias("category"), F.col("cl_from").alias("page_id"), "page_behind")


def category_winners(categorylinks: DataFrame, outdatedness: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """DF[category, page_id, page_behind, size]: the most outdated member of each category, of equals the lowest id."""
    key = [*scope, "category"]
    best = best_per_group(scored_members(categorylinks, outdatedness, scope), key, "page_behind", "page_id")
    return best.join(category_sizes(categorylinks, scope), key).select(*key, "page_id", "page_behind", "size")


def rank_winners(winners: DataFrame, page: DataFrame, n: int) -> DataFrame:
    """The category ranking from the winners of all categories: those of the `n` largest."""
    top = winners.orderBy(F.col("size").desc(), "category").limit(n)
    return _attach_page(top, page, bounded=True).orderBy(F.col("size").desc(), "category").select(
        "category", "page_id", "page_namespace", "page_title", F.col("page_behind").alias("page_outdatedness")
    )


def _attach_page(rows: DataFrame, page: DataFrame, bounded: bool) -> DataFrame:
    attrs = page.select("page_id", "page_namespace", "page_title")
    side = F.broadcast(rows) if bounded else rows
    return attrs.join(side, "page_id")


def category_outdated(
    page: DataFrame,
    categorylinks: DataFrame,
    outdatedness: DataFrame,
    n: int | None = 10,
    ties: str = "first",
    with_size: bool = False,
) -> DataFrame:
    """The most outdated page of each of the ``n`` largest categories that have a scored page.

    Sizes count all members, scored or not; a category without a scored
    member is dropped before the limit; equal sizes go by category name.
    ``ties="first"`` keeps the lowest page id of tied winners; ``"all"`` keeps
    every tied winner and lets the limit count rows; ``"error"`` is ``"all"``
    that raises when a category would appear twice.  ``n=None`` keeps every
    category.
    """
    if ties not in ("first", "all", "error"):
        raise ValueError(f"unknown ties policy {ties!r}")
    sizes = category_sizes(categorylinks)
    scored = scored_members(categorylinks, outdatedness)
    if ties == "first":
        if n is None:
            winners = best_per_group(scored, ["category"], "page_behind", "page_id").join(sizes, "category")
        else:
            best = scored.groupBy("category").agg(F.max("page_behind").alias("page_behind"))
            top = best.join(sizes, "category").orderBy(F.col("size").desc(), "category").limit(n)
            winners = (
                scored.join(F.broadcast(top), ["category", "page_behind"])
                .groupBy("category", "page_behind", "size")
                .agg(F.min("page_id").alias("page_id"))
            )
        out = _attach_page(winners, page, bounded=n is not None)
        if n is not None:
            out = out.orderBy(F.col("size").desc(), "category").limit(n)
    else:
        best = scored.groupBy("category").agg(F.max("page_behind").alias("page_behind"))
        cats = best.join(sizes, "category")
        if n is not None:
            cats = F.broadcast(cats.orderBy(F.col("size").desc(), "category").limit(n))
        winners = scored.join(cats, ["category", "page_behind"])
        if n is not None:
            winners = winners.orderBy(F.col("size").desc(), "category", "page_id").limit(n)
        out = _attach_page(winners, page, bounded=n is not None)
        if ties == "error":
            from linkgraph.session import materialize

            out = materialize(out)
            dup = out.groupBy("category").count().where("count > 1").limit(1).collect()
            if dup:
                raise KeyViolation(f"tied winners in category {dup[0].category!r}")
    cols = [
        F.col("category"),
        F.col("page_id").cast("bigint"),
        F.col("page_namespace").cast("int"),
        "page_title",
        F.col("page_behind").cast("bigint").alias("page_outdatedness"),
    ]
    if with_size:
        cols.append(F.col("size").cast("bigint").alias("category_size"))
    return out.select(*cols)


def rank_in_category(categorylinks: DataFrame, outdatedness: DataFrame) -> DataFrame:
    """Dense rank of every scored member within its category, largest score first."""
    ranked = dense_rank_desc(scored_members(categorylinks, outdatedness), "category", "page_behind", "page_id")
    return ranked.select("category", "page_id", "page_behind", "rnk")


def largest_categories(categorylinks: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest categories, scored or not, with their 1-based position."""
    top = category_sizes(categorylinks).orderBy(F.col("size").desc(), "category").limit(n)
    pos = Window.orderBy(F.col("size").desc(), "category")
    return top.select("category", "size", F.row_number().over(pos).cast("int").alias("rank_no"))


def most_outdated_pages(page: DataFrame, outdatedness: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest scores of the whole wiki, with page attributes and position."""
    top = outdatedness.orderBy(F.col("page_behind").desc(), "page_id").limit(k)
    rows = _attach_page(top, page, bounded=True)
    pos = Window.orderBy(F.col("page_behind").desc(), "page_id")
    return rows.select(
        F.row_number().over(pos).cast("int").alias("rank_no"),
        "page_id",
        "page_namespace",
        "page_title",
        "page_behind",
    )


def category_members(page: DataFrame, categorylinks: DataFrame, outdatedness: DataFrame, category: str) -> DataFrame:
    """Members of one category (exact name) with their score, most outdated first."""
    members = categorylinks.where(F.col("cl_to") == F.lit(category)).select(F.col("cl_from").alias("page_id"))
    rows = members.join(page.select("page_id", "page_namespace", "page_title"), "page_id").join(
        outdatedness, "page_id", "left"
    )
    return rows.select("page_id", "page_namespace", "page_title", "page_behind").orderBy(
        F.col("page_behind").desc_nulls_last(), "page_id"
    )


def outdatedness_by_namespace(page: DataFrame, outdatedness: DataFrame) -> DataFrame:
    """Score summary per namespace of the scored page."""
    return (
        outdatedness.join(page.select("page_id", "page_namespace"), "page_id")
        .groupBy("page_namespace")
        .agg(
            F.count(F.lit(1)).alias("n_pages"),
            F.max("page_behind").alias("max_behind"),
            F.min("page_behind").alias("min_behind"),
            F.avg("page_behind").cast("double").alias("avg_behind"),
        )
    )


def category_outdated_per_scope(
    page: DataFrame,
    categorylinks: DataFrame,
    outdatedness: DataFrame,
    scope: Sequence[str],
    n: int = 10,
) -> DataFrame:
    """The flagship ranking computed separately within each scope (such as a wiki).

    Winners come from a partial aggregation per (scope, category); the ``n``
    largest categories of each scope come from a ``row_number`` filter, which
    Spark plans as a group limit applied before the shuffle, so a scope with
    many categories never sends them all to one task.
    """
    scope = list(scope)
    winners = category_winners(categorylinks, outdatedness, scope)
    pos = Window.partitionBy(*scope).orderBy(F.col("size").desc(), "category")
    top = winners.withColumn("_pos", F.row_number().over(pos)).where(F.col("_pos") <= n)
    attrs = page.select(*scope, "page_id", "page_namespace", "page_title")
    return top.join(attrs, [*scope, "page_id"]).select(
        *scope,
        "category",
        F.col("page_id").cast("bigint"),
        F.col("page_namespace").cast("int"),
        "page_title",
        F.col("page_behind").cast("bigint").alias("page_outdatedness"),
    )
