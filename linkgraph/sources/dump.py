"""Reading SQL dump text as staged tables.

A dump file ``<wiki>-<yyyymmdd>-<table>.sql.gz`` holds comments, a
``CREATE TABLE`` block with one backquoted column per line, then
``INSERT INTO ... VALUES (...),(...);`` lines.  Lines are rows of a DataFrame
(one row per line, spread over the cluster), and everything below is a column
expression evaluated by the JVM: the dump's SQL is never executed.

* Tuples are cut out with a regular expression that understands quoted strings,
  so titles holding ``),(``, commas, quotes or ``NULL`` stay whole.
* A line is *unterminated* when its tuples, put back together, do not give the
  whole line up to the closing ``);`` (text cut off, quote or parenthesis left
  open); it is *field_count* when a tuple's fields differ in number from the
  header.  Such lines yield no rows and go to quarantine.
* Quoted fields are unescaped: ``\\'  \\\\  \\"  \\n  \\r  \\t  \\0`` stand for quote,
  backslash, double quote, newline, CR, tab and NUL; any other escaped
  character stands for itself.  Unquoted ``NULL`` is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.session import scratch_path
from linkgraph.sources.tables import write_table

# One tuple of a VALUES list; group 1 is the text between its parentheses.
TUPLE_PATTERN = r"(?s)\(((?:[^'()]++|'(?:[^'\\]++|\\.)*+')*+)\)"
# One field of a tuple: a quoted string with escapes, or an unquoted token.
FIELD_PATTERN = r"(?s)('(?:[^'\\]++|\\.)*+'|[^,']++)"
INSERT_PREFIX = r"^INSERT INTO\s+`?[^`\s]*`?\s+VALUES\s*"
COLUMN_LINE = r"^\s*`([^`]+)`"

#: Lines in one file of unpacked text; a dump's lines hold up to a megabyte each.
LINES_PER_FILE = 128

# Typed output columns of each dumped table, in output order.
PAGE_DUMP_COLUMNS = [
    ("page_id", "bigint"),
    ("page_namespace", "int"),
    ("page_title", "string"),
    ("page_is_redirect", "int"),
    ("page_is_new", "int"),
    ("page_random", "double"),
    ("page_touched", "string"),
    ("page_links_updated", "string"),
    ("page_latest", "bigint"),
    ("page_len", "bigint"),
    ("page_content_model", "string"),
    ("page_lang", "string"),
]
PAGELINKS_DUMP_COLUMNS = [
    ("pl_from", "bigint"),
    ("pl_namespace", "int"),
    ("pl_title", "string"),
    ("pl_from_namespace", "int"),
]
CATEGORYLINKS_DUMP_COLUMNS = [
    ("cl_from", "bigint"),
    ("cl_to", "string"),
    ("cl_sortkey", "string"),
    ("cl_timestamp", "timestamp"),
    ("cl_sortkey_prefix", "string"),
    ("cl_collation", "string"),
    ("cl_type", "string"),
]
DUMP_COLUMNS = {
    "page": PAGE_DUMP_COLUMNS,
    "pagelinks": PAGELINKS_DUMP_COLUMNS,
    "categorylinks": CATEGORYLINKS_DUMP_COLUMNS,
}


def file_fields(dump_file: Column) -> list[Column]:
    """wiki, snapshot and table name from a dump file name."""
    return [
        F.regexp_extract(dump_file, r"^([^-]*)-", 1).alias("wiki"),
        F.try_to_date(F.regexp_extract(dump_file, r"^[^-]*-([0-9]{8})", 1), "yyyyMMdd").alias("snapshot"),
        F.regexp_extract(dump_file, r"-([A-Za-z_]+)\.sql(?:\.gz)?$", 1).alias("table_name"),
    ]


def _file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/=]+\.sql(?:\.gz)?)(?:/[^/]*)?$", 1)


def dump_files(spark: SparkSession, folder: str) -> DataFrame:
    """DF[path, dump_file, wiki, snapshot, table_name]: the dumps below ``folder``, by name; nothing is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    named = files.select("path", _file_name(F.col("path")).alias("dump_file")).where("dump_file != ''")
    return named.select("path", "dump_file", *file_fields(F.col("dump_file")))


def read_dump_files(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    """DF[dump_file, line_no, line]: the lines of all dumps below ``folder``, or of a list of paths, gzipped or plain.

    A dump is a file ``<wiki>-<yyyymmdd>-<table>.sql.gz``, or a folder of that name
    holding one text file.  Line numbers rise within a file but have gaps.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    return lines.select(
        _file_name(F.col("_metadata.file_path")).alias("dump_file"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    ).where("dump_file != ''")


def unpack_dump_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """As :func:`read_dump_files`, with table_name, from a scratch table that many tasks can read.

    A gzipped file can only be read from its start, by one task.  Each is unpacked once, into
    files of few lines, since a dump's lines are long; what follows is spread over these.
    """
    lines = read_dump_files(spark, paths).withColumn("table_name", file_fields(F.col("dump_file"))[2])
    folder = scratch_path(spark, "dump-text")
    lines.write.option("maxRecordsPerFile", LINES_PER_FILE).partitionBy("table_name").parquet(folder)
    return spark.read.schema(lines.schema).parquet(folder)


def dump_headers(dump_lines: DataFrame) -> DataFrame:
    """DF[dump_file, columns]: the column names of each file's CREATE TABLE block, in order.

    Only the short non-INSERT lines take part, so this never touches the bulk of the data.
    """
    meta = dump_lines.where(~F.col("line").startswith("INSERT INTO")).select("dump_file", "line_no", "line")
    bounds = meta.groupBy("dump_file").agg(
        F.min(F.when(F.col("line").startswith("CREATE TABLE"), F.col("line_no"))).alias("_create")
    )
    block = meta.join(bounds, "dump_file").where(F.col("line_no") > F.col("_create"))
    close = block.groupBy("dump_file").agg(
        F.min(F.when(F.col("line").startswith(")"), F.col("line_no"))).alias("_close")
    )
    cols = (
        block.join(close, "dump_file")
        .where(F.col("_close").isNull() | (F.col("line_no") < F.col("_close")))
        .select("dump_file", "line_no", F.regexp_extract("line", COLUMN_LINE, 1).alias("_name"))
        .where(F.col("_name") != "")
    )
    return cols.groupBy("dump_file").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("line_no", "_name"))), lambda s: s["_name"]).alias(
            "columns"
        )
    )


def _unescape(s: Column) -> Column:
    """Undo MySQL string escapes, scanning escape pairs left to right.

    Splitting at escaped backslashes first leaves pieces in which every
    backslash starts an escape, so the remaining escapes can be replaced in
    any order; the pieces are then joined with single backslashes.
    """
    pieces = F.split(s, r"\\\\")

    def piece(p: Column) -> Column:
        p = F.replace(p, F.lit("\\n"), F.lit("\n"))
        p = F.replace(p, F.lit("\\r"), F.lit("\r"))
        p = F.replace(p, F.lit("\\t"), F.lit("\t"))
        p = F.replace(p, F.lit("\\0"), F.lit("\u0000"))
        return F.regexp_replace(p, r"(?s)\\(.)", "$1")

    return F.array_join(F.transform(pieces, piece), "\\")


def field_value(raw: Column) -> Column:
    """Text value of one raw field: null for ``NULL``, unquoted and unescaped for strings."""
    stripped = F.regexp_extract(raw, r"(?s)^'(.*)'$", 1)
    return (
        F.when(raw == "NULL", F.lit(None).cast("string"))
        .when(raw.startswith("'"), _unescape(stripped))
        .otherwise(raw)
    )


def parse_insert_lines(dump_lines: DataFrame) -> DataFrame:
    """Every INSERT line with its parsed tuples and the reason it is rejected, if any.

    DF[dump_file, line_no, wiki, snapshot, table_name, columns, tuples, reason]
    where ``tuples`` is an array of field arrays (raw text) and ``reason`` is
    null, ``'unterminated'`` or ``'field_count'``.
    """
    # Written out, the headers have a known size, and Spark broadcasts them instead of shuffling the text.
    headers = write_table(dump_headers(dump_lines), scratch_path(dump_lines.sparkSession, "dump-headers"))
    inserts = dump_lines.where(F.col("line").startswith("INSERT INTO")).select("dump_file", "line_no", "line")
    rows = inserts.join(headers, "dump_file", "left")
    body = F.regexp_replace("line", INSERT_PREFIX, "")
    tuples = F.regexp_extract_all(F.col("_body"), F.lit(TUPLE_PATTERN), 1)
    rebuilt = F.concat(F.lit("("), F.array_join(F.col("_tuples"), "),("), F.lit(");"))
    terminated = (F.size("_tuples") > 0) & (rebuilt == F.col("_body"))
    fields = F.transform(F.col("_tuples"), lambda t: F.regexp_extract_all(t, F.lit(FIELD_PATTERN), 1))
    ncols = F.size("columns")
    counts_ok = F.col("columns").isNotNull() & F.forall(
        F.arrays_zip(F.col("_tuples").alias("t"), F.col("_fields").alias("f")),
        lambda z: (F.size(z["f"]) == ncols) & (F.array_join(z["f"], ",") == z["t"]),
    )
    reason = F.when(~terminated, F.lit("unterminated")).when(~counts_ok, F.lit("field_count"))
    return (
        rows.select("dump_file", "line_no", "columns", body.alias("_body"), *file_fields(F.col("dump_file")))
        .withColumn("_tuples", tuples)
        .withColumn("_fields", fields)
        .withColumn("reason", reason)
        .select(
            "dump_file", "line_no", "wiki", "snapshot", "table_name", "columns",
            F.col("_fields").alias("tuples"), "reason",
        )
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """DF[dump_file, line_no, reason]: the INSERT lines that yield no rows."""
    return parsed.where(F.col("reason").isNotNull()).select("dump_file", "line_no", "reason")


def _typed(value: Column, dtype: str) -> Column:
    if dtype == "string":
        return value
    if dtype == "timestamp":
        return F.try_to_timestamp(F.concat(value, F.lit("+0000")), F.lit("yyyy-MM-dd HH:mm:ssZ"))
    return value.try_cast(dtype)


def tuple_rows(dump_lines: DataFrame, table: str) -> DataFrame:
    """The dumps of one table in a single pass: typed rows, and the lines that yield none.

    As :func:`staged_rows` with ``dump_file`` and ``reason``; a rejected line is one
    row with its reason and nulls.  Lines of other tables' dumps aren't parsed.
    """
    own = dump_lines.where(file_fields(F.col("dump_file"))[2] == table)
    return _typed_rows(parse_insert_lines(own), table, ["dump_file", "reason"])


def tuple_schema(table: str) -> str:
    """The schema of :func:`tuple_rows`, for reading stored rows."""
    columns = ", ".join(f"{name} {kind}" for name, kind in DUMP_COLUMNS[table])
    return f"dump_file string, reason string, wiki string, snapshot date, line_no bigint, tuple_no int, {columns}"


def accepted_rows(rows: DataFrame) -> DataFrame:
    """What :func:`staged_rows` gives, from :func:`tuple_rows`."""
    return rows.where("reason is null").drop("dump_file", "reason")


def staged_rows(parsed: DataFrame, table: str) -> DataFrame:
    """One typed row per tuple of the accepted INSERT lines of ``table`` dumps, repeats included."""
    return _typed_rows(parsed.where((F.col("table_name") == table) & F.col("reason").isNull()), table)


def _typed_rows(parsed: DataFrame, table: str, also: Sequence[str] = ()) -> DataFrame:
    spec = DUMP_COLUMNS[table]
    tuples = F.when(F.col("reason").isNull(), F.col("tuples"))
    exploded = parsed.select(
        *also, "wiki", "snapshot", "line_no", "columns", F.posexplode_outer(tuples).alias("_pos", "_f")
    )
    out = [
        *also,
        "wiki",
        "snapshot",
        "line_no",
        (F.col("_pos") + 1).cast("int").alias("tuple_no"),
    ]
    for name, dtype in spec:
        idx = F.array_position(F.col("columns"), F.lit(name))
        raw = F.when(idx > 0, F.element_at(F.col("_f"), idx.cast("int")))
        out.append(_typed(field_value(raw), dtype).alias(name))
    return exploded.select(*out)


def dump_line_report(parsed: DataFrame) -> DataFrame:
    """DF[dump_file, line_no, n_tuples, reason]: tuples parsed per INSERT line (0 when rejected)."""
    return parsed.select(
        "dump_file",
        "line_no",
        F.when(F.col("reason").isNull(), F.size("tuples")).otherwise(F.lit(0)).cast("int").alias("n_tuples"),
        "reason",
    )
