"""Quality rules that clean line by line before they judge a document.

Each line must look like running text: end as a sentence does, not be a row of
links, not be a notice that pages repeat, not be made of symbols or capitals.
Lines that fail are removed, and a document that loses too much of its text this
way is rejected.  A few counts of the whole text reject the plainest junk first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.expressions import let

NOT_WORD = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: A sentence's end, also in scripts other than Latin, with closing quotes or brackets.
SENTENCE_END = r"""[.!?…。！？।؟:;]["'”’»)\]]*\s*$"""
#: Links side by side: three or more separators between short labels.
NAVIGATION = r"(?:[|»›•·][^|»›•·]{0,40}){3}"
#: Notices that sites put on every page.
BOILERPLATE = (
    r"(?i)all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|"
    r"enable javascript|click here|subscribe to our|share on (?:facebook|twitter)|log ?in to"
)
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED = 30


def _repeated_words(words: Column) -> Column:
    """Words of the text inside windows of eight words that occur twice or more in it."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        same = lambda rows, i, row: F.coalesce(F.get(rows, i)["hash"] == row["hash"], F.lit(False))
        twice = let(ordered, lambda rows: F.filter(rows, lambda row, i: same(rows, i - 1, row) | same(rows, i + 1, row)))
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda row: row["at"])),
            F.struct(F.lit(-REPEAT_WORDS).alias("last"), F.lit(0).cast("long").alias("n")),
            lambda so_far, at: F.struct(
                at.alias("last"), (so_far["n"] + F.least(F.lit(REPEAT_WORDS), at - so_far["last"])).alias("n")
            ),
            lambda so_far: so_far["n"],
        )

    windows = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda hashes: F.transform(F.sequence(F.lit(0), F.size(hashes) - REPEAT_WORDS),
                                   lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(REPEAT_WORDS)))),
    )
    count = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0)))
    return F.when(F.size(words) > REPEAT_WORDS, count).otherwise(F.lit(0)).cast("long")


def _is_text(line: Column) -> Column:
    """The line rules; every line without words passes."""
    letters = F.length(line)
    symbols = letters - F.length(F.regexp_replace(line, SYMBOL, ""))
    return ~line.rlike(r"\S") | (
        line.rlike(SENTENCE_END) & ~line.rlike(NAVIGATION) & ~line.rlike(BOILERPLATE)
        & (10 * symbols <= letters) & ((letters < 20) | (line != F.upper(line)) | (line == F.lower(line)))
    )


def judge_documents(docs: DataFrame, min_left: float = 0.5) -> DataFrame:
    """The counts, the cleaned text and the verdict for every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and clean_text.  A document is kept if it doesn't fail the
    base counts (fewer than 20 words, or over 30 % of them repeated) and at least
    `min_left` of its characters are in lines that pass.  A null text has no
    words and is rejected; rows that repeat are judged alike, one by one.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id", text.alias("text"),
        F.array_remove(F.split(text, NOT_WORD), "").alias("words"),
        F.split(text, "\n").alias("lines"),
    )
    worded = F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        "doc_id", "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        let(worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        F.array_join(F.filter("lines", _is_text), "\n").alias("clean_text"),
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (F.length("clean_text") >= min_left * F.length("text"))).alias("kept"),
        "clean_text",
    )
