"""Removing passages that were seen before, by windows of three lines.

A line ends at a newline, at the end of a sentence, and after every word whose hash is less
than those of the three words on either side, about each seventh.  So copies of a passage
are cut alike wherever they stand, also within one long sentence.  Every three consecutive
lines form a window; where they have few words, it goes on over the lines after them, and a
second one over the lines before them.  The first occurrence of a window in the corpus, in order of doc_id and position,
stays, and the words under later ones go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.expressions import let
from linkgraph.session import checkpoint_root, scratch_path
from linkgraph.sources.folders import new_folder, remove_own
from linkgraph.sources.tables import write_table

#: Windows of fewer words can agree by chance.
MIN_WORDS = 10
#: Words on either side that a word is compared with.
NEAR = 3
SENTENCE_ENDS = (". ", "! ", "? ")
#: Letters of scripts without blanks between words (Thai to Myanmar, Khmer, kana, Han); each counts as a word.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\x{20000}-\x{3FFFF}"
#: Between two words; blanks belong to the word before, or are one of their own after such a letter.
_BETWEEN = rf"(?<=\s)(?=\S)|(?<=[{_UNSPACED}])(?=[\s\S])"
_BLANKS = " \t\r\n"


def _words(text: Column) -> Column:
    """The words of `text` with the blanks after them; joined, they are `text`."""
    return F.split(text, _BETWEEN)


def _marked(word: Column) -> Column:
    """The hash of a word without its blanks, and whether it ends a line."""
    hashed = F.xxhash64(F.rtrim(word, F.lit(_BLANKS)))
    return F.struct(hashed.alias("hash"), (F.contains(word, F.lit("\n")) | F.substring(word, -2, 2).isin(*SENTENCE_ENDS)).alias("ends"))


def _line_ends(words: Column, hashes: Column) -> Column:
    """The places of the words that end a line."""

    def least(hash_: Column, i: Column) -> Column:
        before, after = (F.least(*(F.get(hashes, i + side * k) for k in range(1, NEAR + 1))) for side in (-1, 1))
        return F.coalesce((hash_ < before) & (hash_ <= after) & (hash_ != F.xxhash64(F.lit(""))), F.lit(False))

    ends = F.transform(words, lambda w, i: F.when(w["ends"] | (i == F.size(words) - 1) | least(w["hash"], i), i))
    return F.filter(ends, lambda i: i.isNotNull())


def _spans(ends: Column) -> Column:
    """Of every three lines, by their ends: the window from the first on, and where that has to go on, the one back from the last."""

    def windows(last: Column, i: Column) -> Column:
        begin = F.when(i == 2, 0).otherwise(F.get(ends, i - 3) + 1)
        after = F.get(F.filter(F.slice(ends, i + 2, MIN_WORDS), lambda end: end - begin >= MIN_WORDS - 1), F.lit(0))
        starts = F.transform(F.sequence(i - 3, F.greatest(i - 3 - MIN_WORDS, F.lit(-1))), lambda k: F.when(k < 0, 0).otherwise(F.get(ends, k) + 1))
        before = F.get(F.filter(starts, lambda start: last - start >= MIN_WORDS - 1), F.lit(0))
        span = lambda a, b: F.struct(a.cast("int").alias("begin"), b.cast("int").alias("end"))
        return F.when(i < 2, F.array()).when(last - begin >= MIN_WORDS - 1, F.array(span(begin, last))).otherwise(
            F.array(span(begin, after), span(before, last))
        )

    return F.filter(F.flatten(F.transform(ends, windows)), lambda w: (w["end"] - w["begin"]).isNotNull())


def _windows(docs: DataFrame) -> DataFrame:
    """(doc_id, version, begin, end, hash, also): the words that each window spans, and its hashes.

    `version` tells apart texts that share a doc_id.
    """

    def hashed(hashes: Column, spans: Column) -> Column:
        part = lambda w: F.slice(hashes, w["begin"] + 1, w["end"] - w["begin"] + 1)
        return F.transform(spans, lambda w: let(part(w), lambda p: F.struct(
            w["begin"].alias("begin"), w["end"].alias("end"), F.xxhash64(p).alias("hash"), F.hash(p).alias("also")
        )))

    # One expression from text to windows: spread over several selects, parts of it would be computed for every word.
    windows = let(F.transform(_words(F.lower("text")), _marked), lambda words: let(words["hash"], lambda hashes: let(
        _line_ends(words, hashes), lambda ends: hashed(hashes, _spans(ends))
    )))
    known = docs.where("doc_id is not null and text is not null")
    rows = known.select("doc_id", F.xxhash64("text").alias("version"), F.explode_outer(windows).alias("w"))
    return rows.where("w is not null").select("doc_id", "version", "w.*")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, version, spans): the ranges of words that lie under a later occurrence of a window."""
    spark = docs.sparkSession
    stored = new_folder(checkpoint_root(spark), "line-windows")
    windows = write_table(_windows(docs), stored)
    # What is joined is stored first: a join on plain tables can be split where one window is very common.
    store = lambda df, name: write_table(df, scratch_path(spark, name))
    twice = store(windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "common-hashes")
    common = store(windows.join(twice, "hash", "left_semi"), "common-windows")
    remove_own(spark, [stored])
    place = F.struct("doc_id", "version", "begin")
    first = store(common.groupBy("hash", "also").agg(F.min(place).alias("first")), "first-windows")
    later = common.join(first, ["hash", "also"]).where(place > F.col("first"))
    return later.groupBy("doc_id", "version").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))  # at most one for each line


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """`docs` with the texts cleared of passages that an earlier document, or earlier lines, already have.

    Columns and rows stay; a text of which nothing is left becomes empty.  Texts
    with fewer than three lines or ten words, null texts and rows without a
    doc_id stay as they are.  Exact copies of a row count as one document; other
    rows that share a doc_id are documents of their own.
    """
    found = repeated_passages(docs).select(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), F.col("spans").alias("_spans"))
    words = _words(F.col("text"))
    covered = F.flatten(F.transform("_spans", lambda s: F.sequence(s["begin"], s["end"])))
    cut = docs.join(found, (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_version")), "left").select(
        *docs.columns,
        F.when(F.col("_spans").isNotNull(), F.struct(
            words.alias("words"), F.array_except(F.sequence(F.lit(0), F.size(words) - 1), covered).alias("left"),
        )).alias("_cut"),
    )
    # each word that stays is looked up in the split text, which is computed once above
    left = F.array_join(F.transform("_cut.left", lambda i: F.get("_cut.words", i)), "")
    return cut.select(*(F.coalesce(left, F.col("text")).alias("text") if c == "text" else F.col(c) for c in docs.columns))
