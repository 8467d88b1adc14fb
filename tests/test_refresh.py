"""The monthly refresh publishes whole runs, resumes, and keeps the last good run on failure."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from compare import spark_rows
from fixtures import BASE_LINKS, BASE_MEMBERS, BASE_PAGES, S1, S2, links, members, pages
from linkgraph.operators import outdatedness as O
from linkgraph.operators.merge import KeyViolation
from linkgraph.plans import maintenance, refresh
from linkgraph.plans.warehouse import Warehouse
from linkgraph.sources.folders import list_folders


def test_refresh_matches_merge_and_reruns_change_nothing(spark, sf001):
    wh = Warehouse.from_dir(spark, sf001)
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    runs = refresh.monthly_refresh(spark, wh.wiki_page, wh.wiki_pagelinks, wh.wiki_categorylinks, warehouse)
    assert [r.snapshot for r in runs] == wh.page_snapshots
    for table, expected in [
        ("page", wh.page),
        ("pagelinks", wh.pagelinks),
        ("categorylinks", wh.categorylinks),
        ("pageoutdatedness", wh.outdatedness),
        ("categoryoutdated", wh.ranking),
    ]:
        assert spark_rows(refresh.read_published(spark, warehouse, table)) == spark_rows(expected), table
    again = refresh.monthly_refresh(spark, wh.wiki_page, wh.wiki_pagelinks, wh.wiki_categorylinks, warehouse)
    assert again == runs


def test_failed_refresh_keeps_previous_run(spark):
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up second snapshot in which two new pages take the same title.
    clash = [(30, 0, "Fresh", "20230901000000"), (31, 0, "Fresh", "20230901000000")]
    page = pages(spark, BASE_PAGES).unionByName(pages(spark, clash, snapshot=S2))
    link = links(spark, BASE_LINKS)
    member = members(spark, BASE_MEMBERS)
    first = refresh.refresh_snapshot(spark, page, link, member, warehouse, S1)
    with pytest.raises(KeyViolation):
        refresh.refresh_snapshot(spark, page, link, member, warehouse, S2)
    runs = refresh.published_runs(spark, warehouse)
    assert runs == [first]
    ranking = refresh.read_published(spark, warehouse, "categoryoutdated")
    assert sorted(r.category for r in ranking.collect()) == ["Mid", "Small", "Solo"]


def test_resume_after_a_stop(spark):
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    second = [(1, 0, "Alpha", "20230901000000")]
    page = pages(spark, BASE_PAGES).unionByName(pages(spark, second, snapshot=S2))
    link, member = links(spark, BASE_LINKS), members(spark, BASE_MEMBERS)
    refresh.monthly_refresh(spark, page, link, member, warehouse, snapshots=[S1])
    runs = refresh.monthly_refresh(spark, page, link, member, warehouse)
    assert [r.snapshot for r in runs] == [S1, S2]
    touched = {r.page_id: r.page_touched for r in refresh.read_published(spark, warehouse, "page").collect()}
    assert touched[1] == dt.datetime(2023, 9, 1)
    wh = Warehouse(spark, page, link, member)
    expected = O.category_outdated(wh.page, wh.categorylinks, wh.outdatedness)
    assert spark_rows(refresh.read_published(spark, warehouse, "categoryoutdated")) == spark_rows(expected)


def test_late_rows_refresh_their_snapshot_again(spark):
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    link, member = links(spark, BASE_LINKS), members(spark, BASE_MEMBERS)
    first = pages(spark, BASE_PAGES)
    refresh.monthly_refresh(spark, first, link, member, warehouse)
    # A made-up row of the first snapshot that lands long after it was published.
    late = pages(spark, [(2, 0, "Beta", "20230801002000")], loaded=dt.datetime(2099, 1, 1))
    second = pages(spark, [(1, 0, "Alpha", "20230901000000")], snapshot=S2)
    landed = first.unionByName(late).unionByName(second)
    runs = refresh.monthly_refresh(spark, landed, link, member, warehouse)
    assert [r.snapshot for r in runs] == [S1, S2]
    wh = Warehouse(spark, landed, link, member)
    assert spark_rows(refresh.read_published(spark, warehouse, "page")) == spark_rows(wh.page)
    expected = O.category_outdated(wh.page, wh.categorylinks, wh.outdatedness)
    assert spark_rows(refresh.read_published(spark, warehouse, "categoryoutdated")) == spark_rows(expected)


def test_late_links_and_a_stop_while_running_again(spark, monkeypatch):
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    second = pages(spark, [(1, 0, "Alpha", "20230901000000")], snapshot=S2)
    page, link, member = pages(spark, BASE_PAGES).unionByName(second), links(spark, BASE_LINKS), members(spark, BASE_MEMBERS)
    before = refresh.monthly_refresh(spark, page, link, member, warehouse)
    more = link.unionByName(links(spark, [(2, 0, "Late_target")]))  # a link made up for the test
    build = refresh.build_run

    def stops_at_the_second(*args):
        if S2 in args:
            raise RuntimeError("stopped")
        return build(*args)

    monkeypatch.setattr(refresh, "build_run", stops_at_the_second)
    with pytest.raises(RuntimeError):
        refresh.monthly_refresh(spark, page, more, member, warehouse)
    assert refresh.published_runs(spark, warehouse) == before  # readers see none of the half-done runs
    monkeypatch.setattr(refresh, "build_run", build)
    refresh.monthly_refresh(spark, page, more, member, warehouse)
    wh = Warehouse(spark, page, more, member)
    found = spark_rows(refresh.read_published(spark, warehouse, "pagelinks"))
    assert found == spark_rows(wh.pagelinks) and (2, 0, "Late_target") in found


def _small_months(spark):
    """Three months made up for the test: titles swap, vanish, come back and get new owners, links and members come."""
    s3 = dt.date(2023, 10, 1)
    page = pages(spark, BASE_PAGES)
    page = page.unionByName(pages(spark, [(1, 0, "Beta", "20230901000000"), (2, 0, "Alpha", "20230801000000"), (8, 0, "Missing", "20230715000000")], S2))
    page = page.unionByName(pages(spark, [(3, 0, "Moved", "20230801000500"), (9, 0, "Gamma", "20230601000000"), (12, 0, "Alpha", "20230701000000")], s3))
    link = links(spark, BASE_LINKS).unionByName(links(spark, [(8, 0, "Alpha"), (7, 0, "Missing")], S2)).unionByName(links(spark, [(9, 0, "Moved")], s3))
    member = members(spark, BASE_MEMBERS).unionByName(members(spark, [(8, "Solo"), (1, "Big")], S2)).unionByName(members(spark, [(9, "Solo"), (9, "New")], s3))
    return [S1, S2, s3], page, link, member


def test_only_the_new_dump_lands(spark):
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    months, *tables = _small_months(spark)
    for i, month in enumerate(months):
        own = [t.where(t.snapshot == month) for t in tables]
        assert [r.snapshot for r in refresh.monthly_refresh(spark, *own, warehouse)] == months[:i + 1]
        wh = Warehouse(spark, *(t.where(t.snapshot <= month) for t in tables))
        expected = {"page": wh.page, "pagelinks": wh.pagelinks, "categorylinks": wh.categorylinks,
                    "pageoutdatedness": wh.outdatedness, "categoryoutdated": wh.ranking}
        for name, rows in expected.items():
            assert spark_rows(refresh.read_published(spark, warehouse, name)) == spark_rows(rows), (month, name)
        run = refresh.published_runs(spark, warehouse)[-1]
        resolved = wh.resolved_links.drop("target_touched")
        assert spark_rows(refresh.read_links(spark, run.parts)) == spark_rows(resolved)


def test_a_small_change_scores_few_sources(spark, sf001):
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse.from_dir(spark, sf001)
    first = wh.page_snapshots[0]
    refresh.refresh_snapshot(spark, wh.wiki_page, wh.wiki_pagelinks, wh.wiki_categorylinks, warehouse, first)
    later = dt.date(2030, 1, 1)
    source, title = refresh.read_published(spark, warehouse, "page").orderBy("page_id").first()[0:3:2]
    run = refresh.refresh_snapshot(spark, pages(spark, [(-1, 0, "Made up", "20290101000000")], later),
                                   links(spark, [(-1, 0, title), (source, 0, "Made up")], later), members(spark, [], later), warehouse, later)
    assert spark.read.parquet(f"{run.path}/affected_sources").count() == 2


def test_late_rows_when_later_dumps_are_gone(spark):
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    months, *tables = _small_months(spark)
    refresh.monthly_refresh(spark, *tables, warehouse)
    late = links(spark, [(2, 0, "Late_target")])  # a link made up for the test
    landed = [t.where(t.snapshot == S1) for t in tables]
    landed[1] = landed[1].unionByName(late)
    assert [r.snapshot for r in refresh.monthly_refresh(spark, *landed, warehouse)] == months
    wh = Warehouse(spark, tables[0], tables[1].unionByName(late), tables[2])
    for name, rows in {"page": wh.page, "pagelinks": wh.pagelinks, "pageoutdatedness": wh.outdatedness}.items():
        assert spark_rows(refresh.read_published(spark, warehouse, name)) == spark_rows(rows), name


def test_maintenance_keeps_rows_and_goes_on(spark, monkeypatch):
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    months, *tables = _small_months(spark)
    refresh.monthly_refresh(spark, *tables, warehouse, snapshots=months[:2])
    with monkeypatch.context() as patched:
        patched.setattr(refresh.M, "check_state", lambda *_: 1 / 0)  # a refresh that stops half way
        with pytest.raises(ZeroDivisionError):
            refresh.monthly_refresh(spark, *tables, warehouse)
    refresh.monthly_refresh(spark, *tables, warehouse)
    runs = refresh.published_runs(spark, warehouse)
    before = {(r.snapshot, name): spark_rows(refresh.read_run(spark, r, name)) for r in runs[1:] for name in refresh.PRODUCTION}
    reader = refresh.read_published(spark, warehouse, "pagelinks")
    assert maintenance.maintain_warehouse(spark, warehouse) == []
    kept = refresh.published_runs(spark, warehouse)
    assert [len(r.parts) for r in kept] == [1, 2]
    assert {(r.snapshot, name): spark_rows(refresh.read_run(spark, r, name)) for r in kept for name in refresh.PRODUCTION} == before
    assert spark_rows(reader) == before[months[2], "pagelinks"]  # a query that began before still finishes
    assert len(list_folders(spark, f"{warehouse}/runs")) == 2
    left = list_folders(spark, f"{warehouse}/parts")
    maintenance.maintain_warehouse(spark, warehouse)
    assert refresh.published_runs(spark, warehouse) == kept and list_folders(spark, f"{warehouse}/parts") == left
    assert refresh.monthly_refresh(spark, *tables, warehouse) == kept

    later = dt.date(2023, 11, 1)
    more = [tables[0].unionByName(pages(spark, [(2, 0, "Back", "20231001000000")], later)), *tables[1:]]
    refresh.monthly_refresh(spark, *more, warehouse)
    wh = Warehouse(spark, *more)
    assert spark_rows(refresh.read_published(spark, warehouse, "pageoutdatedness")) == spark_rows(wh.outdatedness)
    late = tables[1].unionByName(links(spark, [(2, 0, "Late")], S2)).where(tables[1].snapshot > S1)
    with pytest.raises(ValueError, match="neither landed nor stored"):
        refresh.monthly_refresh(spark, *(t.where(t.snapshot > S1) for t in (tables[0], late, tables[2])), warehouse)
