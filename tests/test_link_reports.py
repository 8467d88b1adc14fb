"""Importance and repair proposals against worked examples, made up for the test."""

from __future__ import annotations

import numpy as np
from fixtures import S2, links, members, pages

from linkgraph.operators.importance import page_importance
from linkgraph.operators.repairs import dangling_link_repairs
from linkgraph.plans.warehouse import Warehouse


def test_importance_solves_the_rank_equation(spark):
    edges = [(1, 2), (1, 3), (2, 3), (3, 1), (4, 3), (5, 6), (3, 3)]  # 6 and 7 link to nothing, 3 also to itself
    page = spark.range(1, 8).withColumnRenamed("id", "page_id")
    got = {r.page_id: r for r in page_importance(page, spark.createDataFrame(edges, "pl_from long, target_id long")).collect()}
    follow = np.zeros((7, 7))
    for a, b in edges:
        follow[b - 1, a - 1] = a != b
    n_links = follow.sum(0)
    follow = np.where(n_links > 0, follow / np.maximum(n_links, 1), 1 / 7)
    exact = np.linalg.solve(np.eye(7) - 0.85 * follow, np.full(7, 0.15 / 7))
    assert [got[i].n_links for i in range(1, 8)] == n_links.tolist()
    np.testing.assert_allclose([got[i]["rank"] for i in range(1, 8)], exact, rtol=1e-3)
    nothing = spark.createDataFrame([], "pl_from long, target_id long")
    assert page_importance(page.limit(0), nothing).collect() == []


def test_repairs_name_the_renamed_or_alike_page(spark):
    t = "20230801000000"
    first = [(1, 0, "Old_name", t), (2, 0, "Straße", t), (3, 0, "Two_words", t)]
    second = [(1, 0, "New_name", t)]
    wanted = [(2, 0, "Old_name"), (3, 0, "straße"), (1, 0, " two words_"), (1, 0, "TWO_words"), (1, 1, "two_words"), (1, 0, "Straße")]
    wh = Warehouse(
        spark, pages(spark, first).unionByName(pages(spark, second, snapshot=S2)),
        links(spark, wanted, snapshot=S2), members(spark, [(1, "Any")]),
    )
    got = {(r.pl_title, r.n_sources, r.reason, r.page_id, r.page_title) for r in dangling_link_repairs(wh.page_merge, wh.page, wh.pagelinks).collect()}
    assert got == {
        ("Old_name", 1, "renamed", 1, "New_name"), ("straße", 1, "spelling", 2, "Straße"),
        (" two words_", 1, "spelling", 3, "Two_words"),
    }
