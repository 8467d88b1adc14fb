"""Writing tables as SQL dump files, to load or restore a database with them.

Every table becomes a folder ``<wiki>-<yyyymmdd>-<table>.sql.gz`` of gzipped text files.  The
first holds the ``CREATE TABLE`` block with the keys, the others the ``INSERT`` lines, so the
files load in order of their names, and :mod:`linkgraph.sources.dump` reads them back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tuples in one INSERT line.
TUPLES = 200
SQL_TYPES = {"bigint": "bigint", "int": "int", "string": "varchar(255)", "timestamp": "datetime"}
KEYS = {
    "page": ["PRIMARY KEY (`page_id`)", "UNIQUE KEY `name_title` (`page_namespace`,`page_title`)"],
    "pagelinks": ["PRIMARY KEY (`pl_from`,`pl_namespace`,`pl_title`)"],
    "categorylinks": ["PRIMARY KEY (`cl_from`,`cl_to`)"],
    "pageoutdatedness": ["PRIMARY KEY (`page_id`)"],
    "categoryoutdated": ["PRIMARY KEY (`category`)"],
}
ESCAPES = {"\\": "\\\\", "'": "\\'", '"': '\\"', "\n": "\\n", "\r": "\\r", "\0": "\\0"}


def _field(name: str, kind: str) -> Column:
    value = F.col(name)
    if kind == "timestamp":
        value = F.date_format(value, "yyyy-MM-dd HH:mm:ss")
    elif kind == "string":
        value = reduce(lambda text, e: F.replace(text, F.lit(e[0]), F.lit(e[1])), ESCAPES.items(), value)
    quoted = F.concat(F.lit("'"), value, F.lit("'")) if kind in ("string", "timestamp") else value.cast("string")
    return F.coalesce(quoted, F.lit("NULL"))


def tuple_texts(df: DataFrame) -> DataFrame:
    """DF[tuple_text]: each row as it stands in an INSERT line."""
    return df.select(F.concat(F.lit("("), F.concat_ws(",", *(_field(*c) for c in df.dtypes)), F.lit(")")).alias("tuple_text"))


def write_dump(df: DataFrame, folder: str, wiki: str, day: dt.date, table: str) -> None:
    """Write one table as a dump below `folder`; the session's time zone must be UTC."""
    columns = [f"`{name}` {SQL_TYPES[kind]}" for name, kind in df.dtypes]
    block = ",\n".join(f"  {line}" for line in [*columns, *KEYS.get(table, [])])
    header = df.sparkSession.createDataFrame([(f"CREATE TABLE `{table}` (\n{block}\n);",)], "value string").coalesce(1)
    line = F.floor(F.monotonically_increasing_id() / TUPLES)
    grouped = tuple_texts(df).groupBy(line).agg(F.array_join(F.collect_list("tuple_text"), ",").alias("t"))
    inserts = grouped.select(F.concat(F.lit(f"INSERT INTO `{table}` VALUES "), "t", F.lit(";")).alias("value"))
    header.union(inserts).write.option("compression", "gzip").text(f"{folder}/{wiki}-{day:%Y%m%d}-{table}.sql.gz")
