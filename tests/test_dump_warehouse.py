"""Two months of gzipped dumps of two wikis, made up for the test."""

from __future__ import annotations

import datetime as dt
import gzip

from linkgraph.plans import dump_warehouse as W

COLUMNS = {
    "page": ["page_id", "page_namespace", "page_title", "page_touched"],
    "pagelinks": ["pl_from", "pl_namespace", "pl_title"],
    "categorylinks": ["cl_to", "cl_from"],
}
OCT, NOV, DEC = dt.date(2026, 10, 1), dt.date(2026, 11, 1), dt.date(2026, 12, 1)


def _dump(folder, wiki, day, table, rows, columns=None):
    columns = columns or COLUMNS[table]
    head = [f"CREATE TABLE `{table}` (", *(f"  `{c}` int," for c in columns), ") ENGINE=InnoDB;"]
    body = [f"INSERT INTO `{table}` VALUES {','.join(str(r).replace(', ', ',') for r in rows)};"]
    with gzip.open(folder / f"{wiki}-{day:%Y%m%d}-{table}.sql.gz", "wt") as f:
        f.write("\n".join(head + body) + "\n")


def _month(folder, wiki, day, pages, links, members):
    _dump(folder, wiki, day, "page", pages)
    _dump(folder, wiki, day, "pagelinks", links)
    _dump(folder, wiki, day, "categorylinks", members)


def _winners(ranking):
    return sorted((r.wiki, r.snapshot, r.category, r.page_title, r.page_outdatedness) for r in ranking.collect())


def test_later_dumps_update_the_warehouse(spark, tmp_path):
    dumps, warehouse = tmp_path / "dumps", str(tmp_path / "warehouse")
    dumps.mkdir()
    old, new, newer = "20260901000000", "20260901000010", "20260901000025"
    _month(dumps, "aa", OCT, [(1, 0, "A", new), (2, 0, "B", old)], [(1, 0, "B"), (9, 0, "B")], [("Cat", 1), ("Cat", 2)])
    _month(dumps, "bb", OCT, [(1, 0, "B", new), (2, 0, "A", old)], [(1, 0, "A")], [("Dog", 1), ("Dog", 2)])
    first = [("aa", OCT, "Cat", "A", 10), ("bb", OCT, "Dog", "B", 10)]
    assert _winners(W.refresh_from_dump_files(spark, str(dumps), warehouse)) == first

    # aa: page 1 is gone and two new ids carry its title; bb: two new pages share one
    _month(dumps, "aa", NOV, [(2, 0, "B", old), (7, 0, "A", newer), (8, 0, "A", new)], [(2, 0, "A")], [("Cat", 2)])
    _month(dumps, "bb", NOV, [(5, 0, "C", new), (6, 0, "C", new)], [(5, 0, "A")], [("Dog", 5)])
    second = [*first, ("aa", NOV, "Cat", "A", 25)]
    assert _winners(W.refresh_from_dump_files(spark, str(dumps), warehouse)) == sorted(second)
    ties = [tuple(r) for r in W.absorbed_title_ties(spark, warehouse).drop("page_touched").collect()]
    assert ties == [("aa", NOV, 1, 0, "A", 2)]
    held = {tuple(r) for r in W.refused_titles(spark, warehouse).select("wiki", "snapshot", "page_title", "page_id").collect()}
    assert held == {("bb", NOV, "C", 5), ("bb", NOV, "C", 6)}

    # aa lacks a file; bb goes on from its October tables, with another column order
    _dump(dumps, "aa", DEC, "page", [(1, 0, "Z", newer)])
    _month(dumps, "bb", DEC, [(1, 0, "B", newer)], [(1, 0, "A")], [("Dog", 1)])
    _dump(dumps, "bb", DEC, "page", [("B", newer, 0, 1)], ["page_title", "page_touched", "page_namespace", "page_id"])
    third = [*second, ("bb", DEC, "Dog", "B", 25)]
    assert _winners(W.refresh_from_dump_files(spark, str(dumps), warehouse)) == sorted(third)
    refused = {(r.wiki, r.snapshot, r.refused) for r in W.refresh_log(spark, warehouse).where("refused is not null").collect()}
    assert refused == {("bb", NOV, "repeated_title"), ("aa", DEC, "missing_file")}


def _ledger(spark, warehouse):
    rows = W.load_ledger(spark, warehouse).drop("wiki").where("wiki = 'bb'").collect()
    return {(r.snapshot, r.table_name): (r.landed, r.n_rows, r.n_rejected_lines, r.outcome) for r in rows}


def test_late_wikis_and_files_are_loaded_and_parsed_once(spark, tmp_path, monkeypatch):
    dumps, warehouse = tmp_path / "dumps", str(tmp_path / "warehouse")
    dumps.mkdir()
    old, new, newer = "20260901000000", "20260901000010", "20260901000025"
    parsed, unpack = [], W.D.unpack_dump_files
    monkeypatch.setattr(W.D, "unpack_dump_files", lambda spark, paths: parsed.extend(paths) or unpack(spark, paths))
    _month(dumps, "aa", OCT, [(1, 0, "A", new), (2, 0, "B", old)], [(1, 0, "B")], [("Cat", 1)])
    _month(dumps, "aa", NOV, [(1, 0, "A", newer)], [(1, 0, "B")], [("Cat", 1)])
    first = [("aa", OCT, "Cat", "A", 10), ("aa", NOV, "Cat", "A", 25)]
    assert _winners(W.refresh_from_dump_files(spark, str(dumps), warehouse)) == sorted(first)
    # bb's October lands after aa's November, at first without its links; one of its lines is cut off
    _dump(dumps, "bb", OCT, "page", [(1, 0, "A", new), (2, 0, "B", old)])
    _dump(dumps, "bb", OCT, "categorylinks", [("Dog", 1)])
    with gzip.open(dumps / "bb-20261001-categorylinks.sql.gz", "at") as f:
        f.write("INSERT INTO `categorylinks` VALUES ('Dog',2\n")
    assert _winners(W.refresh_from_dump_files(spark, str(dumps), warehouse)) == sorted(first)
    pages, members = (True, 2, 0, "missing_file"), (True, 1, 1, "missing_file")
    assert _ledger(spark, warehouse) == {(OCT, "page"): pages, (OCT, "categorylinks"): members, (OCT, "pagelinks"): (False, 0, 0, "missing_file")}
    _dump(dumps, "bb", OCT, "pagelinks", [(1, 0, "B")])
    both = sorted([*first, ("bb", OCT, "Dog", "A", 10)])
    assert _winners(W.refresh_from_dump_files(spark, str(dumps), warehouse)) == both
    assert {row[3] for row in _ledger(spark, warehouse).values()} == {"applied"}
    assert _winners(W.refresh_from_dump_files(spark, str(dumps), warehouse)) == both
    assert len(parsed) == len(set(parsed)) == 9


def test_many_tasks_parse_one_gzipped_file(spark, tmp_path):
    with gzip.open(tmp_path / "aa-20261001-pagelinks.sql.gz", "wt") as f:
        f.write("CREATE TABLE `pagelinks` (\n  `pl_from` int,\n  `pl_namespace` int,\n  `pl_title` int\n);\n")
        f.writelines(f"INSERT INTO `pagelinks` VALUES ({i},0,'T');\n" for i in range(1000))
    lines = W.D.unpack_dump_files(spark, [str(tmp_path / "aa-20261001-pagelinks.sql.gz")])
    rows = W.D.tuple_rows(lines.drop("table_name"), "pagelinks")
    assert rows.select("pl_from").distinct().count() == 1000
    assert lines.select("_metadata.file_path").distinct().count() == 8
