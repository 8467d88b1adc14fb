"""SQL dump text: escaping, quarantine reasons and an exact round trip."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkgraph.sources import dump as D

FILE = "testwiki-20230801-page.sql.gz"
HEADER = [
    "-- made-up dump for the tests",
    "CREATE TABLE `page` (",
    "  `page_id` int(8) unsigned NOT NULL,",
    "  `page_title` varbinary(255) NOT NULL DEFAULT '',",
    "  `page_lang` varbinary(35) DEFAULT NULL,",
    "  PRIMARY KEY (`page_id`)",
    ") ENGINE=InnoDB DEFAULT CHARSET=binary;",
]


def _lines(spark, inserts, file=FILE):
    rows = [(file, i + 1, line) for i, line in enumerate(HEADER + inserts)]
    return spark.createDataFrame(rows, "dump_file string, line_no bigint, line string")


def test_escapes_and_quoted_punctuation(spark):
    line = r"""INSERT INTO `page` VALUES (1,'O\'Neil),(x',NULL),(2,'Café','\\\n'),(3,'a\\','NULL'),(4,'l\nb','');"""
    parsed = D.parse_insert_lines(_lines(spark, [line]))
    rows = D.staged_rows(parsed, "page").orderBy("tuple_no").collect()
    assert [(r.page_id, r.page_title, r.page_lang) for r in rows] == [
        (1, "O'Neil),(x", None),
        (2, "Café", "\\\n"),
        (3, "a\\", "NULL"),
        (4, "l\nb", ""),
    ]
    assert rows[0].wiki == "testwiki" and rows[0].snapshot == dt.date(2023, 8, 1)
    assert D.quarantine(parsed).count() == 0


def test_quarantine_reasons(spark):
    inserts = [
        "INSERT INTO `page` VALUES (1,'a',NULL),(2,'b',NULL);",
        "INSERT INTO `page` VALUES (1,'a',NULL),(2,'unfinished",
        "INSERT INTO `page` VALUES (1,'a',NULL),(2,'b');",
        "INSERT INTO `page` VALUES (1,'a',NULL),(2,'b',NULL)",
    ]
    parsed = D.parse_insert_lines(_lines(spark, inserts))
    reasons = {r.line_no: r.reason for r in D.quarantine(parsed).collect()}
    first = len(HEADER) + 1
    assert reasons == {first + 1: "unterminated", first + 2: "field_count", first + 3: "unterminated"}
    staged = D.staged_rows(parsed, "page")
    assert {r.line_no for r in staged.collect()} == {first}
    report = {r.line_no: (r.n_tuples, r.reason) for r in D.dump_line_report(parsed).collect()}
    assert report[first] == (2, None) and report[first + 2] == (0, "field_count")


def _quote(s):
    if s is None:
        return "NULL"
    out = s.replace("\\", "\\\\").replace("'", "\\'").replace('"', '\\"')
    out = out.replace("\n", "\\n").replace("\r", "\\r").replace("\t", "\\t").replace("\x00", "\\0")
    return "'" + out + "'"


def test_round_trip_of_landed_titles(spark, sf001):
    """Render landed titles as dump text and read them back unchanged."""
    titles = [
        r.page_title
        for r in spark.read.parquet(f"{sf001}/wiki_page.parquet")
        .where("page_title IS NOT NULL")
        .select("page_title")
        .distinct()
        .orderBy("page_title")
        .collect()
    ]
    # Made-up awkward values added to the landed ones.
    titles += ["x),(y", "a\\'b", "tab\there", "nul\x00byte", "NULL", "quote\"d", "back\\"]
    rows = [(i, t, None if i % 5 == 0 else t[:3]) for i, t in enumerate(titles)]
    per_line = 40
    inserts = []
    for start in range(0, len(rows), per_line):
        chunk = rows[start : start + per_line]
        tuples = ",".join(f"({i},{_quote(t)},{_quote(lang)})" for i, t, lang in chunk)
        inserts.append(f"INSERT INTO `page` VALUES {tuples};")
    parsed = D.parse_insert_lines(_lines(spark, inserts))
    back = {(r.page_id, r.page_title, r.page_lang) for r in D.staged_rows(parsed, "page").collect()}
    assert back == set(rows)
    assert D.quarantine(parsed).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_insert_line_is_parsed_or_quarantined(spark, folder):
    import os

    from conftest import DATA_ROOT

    lines = spark.read.parquet(os.path.join(DATA_ROOT, folder, "dump_lines.parquet"))
    parsed = D.parse_insert_lines(lines)
    inserts = {(r.dump_file, r.line_no) for r in lines.where("line LIKE 'INSERT INTO%'").collect()}
    quarantined = {(r.dump_file, r.line_no) for r in D.quarantine(parsed).collect()}
    yielding = set()
    for table in D.DUMP_COLUMNS:
        staged = D.staged_rows(parsed, table).select("wiki", "snapshot", "line_no").distinct().collect()
        files = {r.dump_file for r in parsed.where(F.col("table_name") == table).select("dump_file").distinct().collect()}
        for f in files:
            wiki, day = f.split("-")[0], f.split("-")[1]
            yielding |= {
                (f, r.line_no) for r in staged if r.wiki == wiki and r.snapshot.strftime("%Y%m%d") == day
            }
    assert quarantined | yielding == inserts
    assert not quarantined & yielding


def test_exported_dumps_read_back(spark, tmp_path):
    import datetime as dt

    from linkgraph.sources import dump as D
    from linkgraph.sources.dump_export import tuple_texts, write_dump

    # Titles made up to hold everything that a dump has to escape.
    titles = ["plain", "it's", 'a "b"', "back\\slash\\n", "two\nlines\r", "nul\0", "),(", "NULL", ""]
    rows = [(i, 0, t, dt.datetime(2026, 10, 1, 1, 2, 3)) for i, t in enumerate(titles * 60)]
    page = spark.createDataFrame(rows, "page_id bigint, page_namespace int, page_title string, page_touched timestamp").repartition(3)
    write_dump(page, str(tmp_path), "aa", dt.date(2026, 10, 1), "page")
    back = D.staged_rows(D.parse_insert_lines(D.read_dump_files(spark, str(tmp_path))), "page")
    got = {(r.page_id, r.page_title, r.page_touched) for r in back.collect()}
    assert got == {(i, t, "2026-10-01 01:02:03") for i, _, t, _ in rows}
    texts = {r.tuple_text for r in tuple_texts(page.where("page_id in (1, 3)")).collect()}
    assert texts == {"(1,0,'it\\'s','2026-10-01 01:02:03')", "(3,0,'back\\\\slash\\\\n','2026-10-01 01:02:03')"}
