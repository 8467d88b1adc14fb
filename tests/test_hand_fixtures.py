"""The hand-built snapshots: sign of the score, ties, orphans, both upsert keys."""

from __future__ import annotations

import json

import pytest
from fixtures import BASE_LINKS, BASE_MEMBERS, BASE_PAGES, S2, links, members, pages
from linkgraph.operators import outdatedness as O
from linkgraph.operators.merge import KeyViolation
from linkgraph.plans.warehouse import Warehouse


def _base(spark, extra_pages=(), extra_links=(), extra_members=()):
    return Warehouse(
        spark,
        pages(spark, BASE_PAGES + list(extra_pages)),
        links(spark, BASE_LINKS + list(extra_links)),
        members(spark, BASE_MEMBERS + list(extra_members)),
    )


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_load_into_empty_tables(spark):
    wh = _base(spark)
    assert wh.page.count() == 7
    assert wh.pagelinks.count() == 10
    assert wh.categorylinks.count() == 10


def test_outdatedness_sign_and_filters(spark):
    wh = _base(spark)
    assert _rows(wh.outdatedness, "page_id", "page_behind") == [(1, 600), (4, 3000), (5, 240)]


def test_flagship_ranking(spark):
    wh = _base(spark)
    expected = [("Mid", 1, 0, "Alpha", 600), ("Small", 4, 14, "Alpha", 3000), ("Solo", 5, 0, "Café", 240)]
    got = O.category_outdated(wh.page, wh.categorylinks, wh.outdatedness, n=10)
    assert _rows(got, *O.RANKING_COLUMNS) == expected
    top2 = O.category_outdated(wh.page, wh.categorylinks, wh.outdatedness, n=2)
    assert _rows(top2, *O.RANKING_COLUMNS) == expected[:2]


def test_target_newer_direction(spark):
    wh = _base(spark)
    assert _rows(wh.outdatedness_target_newer, "page_id", "page_behind") == [(2, 3600), (6, 240)]
    got = O.category_outdated(wh.page, wh.categorylinks, wh.outdatedness_target_newer, n=10)
    assert _rows(got, *O.RANKING_COLUMNS) == [("Big", 2, 0, "Beta", 3600), ("Mid", 2, 0, "Beta", 3600)]


@pytest.mark.parametrize(
    "ties,expected",
    [("first", [("Mid", 1), ("Small", 4)]), ("all", [("Mid", 1), ("Mid", 8)])],
)
def test_tied_winners(spark, ties, expected):
    wh = _base(spark, [(8, 0, "Delta", "20230801001000")], [(8, 0, "Beta")], [(8, "Mid")])
    got = O.category_outdated(wh.page, wh.categorylinks, wh.outdatedness, n=2, ties=ties)
    assert _rows(got, "category", "page_id") == expected


def test_tied_winners_can_refuse(spark):
    wh = _base(spark, [(8, 0, "Delta", "20230801001000")], [(8, 0, "Beta")], [(8, "Mid")])
    with pytest.raises(KeyViolation):
        O.category_outdated(wh.page, wh.categorylinks, wh.outdatedness, n=2, ties="error")


def test_second_snapshot_upsert(spark):
    staged = [
        (1, 0, "Alpha", "20230901000000"),
        (3, 0, "Gamma_2", "20230901000000"),
        (20, 0, "Beta", "20230901000100"),
        (21, 0, "Gamma", "20230901000200"),
    ]
    second_links = [(1, 0, "Beta"), (20, 0, "Alpha"), (21, 0, "Gamma_2")]
    wh = Warehouse(
        spark,
        pages(spark, BASE_PAGES).unionByName(pages(spark, staged, snapshot=S2)),
        links(spark, BASE_LINKS).unionByName(links(spark, second_links, snapshot=S2)),
        members(spark, BASE_MEMBERS),
    )
    assert wh.page.count() == 8
    assert wh.pagelinks.count() == 11
    assert _rows(wh.outdatedness, "page_id", "page_behind") == [(2, 2674860), (3, 2678100), (5, 240), (21, 120)]
    titles = dict(_rows(wh.page, "page_id", "page_title"))
    assert titles[3] == "Gamma_2" and titles[21] == "Gamma" and 20 not in titles


def test_title_swap_within_a_snapshot(spark):
    swapped = [(1, 0, "Beta", "20230901000000"), (2, 0, "Alpha", "20230901000000")]
    wh = Warehouse(
        spark,
        pages(spark, BASE_PAGES).unionByName(pages(spark, swapped, snapshot=S2)),
        links(spark, BASE_LINKS),
        members(spark, BASE_MEMBERS),
    )
    titles = dict(_rows(wh.page, "page_id", "page_title"))
    assert titles[1] == "Beta" and titles[2] == "Alpha"


def test_repeated_title_fails_the_merge(spark):
    clash = [(30, 0, "Fresh", "20230901000000"), (31, 0, "Fresh", "20230901000000")]
    wh = Warehouse(
        spark,
        pages(spark, BASE_PAGES).unionByName(pages(spark, clash, snapshot=S2)),
        links(spark, BASE_LINKS),
        members(spark, BASE_MEMBERS),
    )
    with pytest.raises(KeyViolation):
        wh.page_merge


def test_cycles_and_ancestors_of_a_small_graph(spark):
    from linkgraph.operators import graph as G

    # a -> b -> c -> a, a tail on either side of it, a category in itself, and a second way from b to c
    pairs = ["ab", "bc", "ca", "xa", "yx", "cd", "de", "ss", "bq", "qc"]
    edges = spark.createDataFrame([tuple(p) for p in pairs], "child string, parent string")
    expected = {("a", 3), ("b", 3), ("c", 3), ("q", 4), ("s", 1)}
    for part in (edges, G.cyclic_part(edges)):
        cycles = G.category_cycles(G.category_ancestors(part))
        assert {(r.category, r.cycle_length) for r in cycles.collect()} == expected
    assert {"".join(r) for r in G.cyclic_part(edges).collect()} == {"ab", "bc", "ca", "ss", "bq", "qc"}
    depth = {r.category: r.depth for r in G.distance_to(edges, "e").collect()}
    assert depth == {"e": 0, "d": 1, "c": 2, "b": 3, "q": 3, "a": 4, "x": 5, "y": 6}
