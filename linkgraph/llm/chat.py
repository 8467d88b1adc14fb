r"""Conversations as training text that reads back to the same turns.

A turn is written as ``<s>role`` + newline + ``text</s>``.  The parser needs
nothing else: it splits at ``</s>``, takes the role from the first line, rejects a
text with a bare control string and unescapes the others.  Every turn is first written as it is and parsed again; where
the parser recovers something else, the text holds control strings and is
escaped: a backslash goes behind the first character of each, beside any that is
there already, and the parser takes one away.  One pass always suffices, since no
control string is left, and the whole conversation is parsed once more to prove it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, END = "<s>", "</s>"
#: What follows the first character of a control string; [INST] and [/INST] are marks of common chat models.
_TAIL = r"(?=/?s>|/?INST\])"
#: A control string that isn't escaped.
_BARE = r"[<\[]" + _TAIL


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)" + _TAIL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _TAIL, "$1")


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(BEGIN), F.url_encode(role), F.lit("\n"), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, or of one turn; a text with a bare control string is null."""
    pieces = F.filter(F.split(formatted, END), lambda piece: piece != "")
    role = lambda piece: F.substring_index(piece, "\n", 1)
    text = lambda piece: F.substr(piece, F.length(role(piece)) + 2)
    return F.transform(pieces, lambda piece: F.struct(
        F.try_url_decode(F.substr(role(piece), F.lit(len(BEGIN) + 1))).alias("role"),
        F.when(~F.rlike(text(piece), F.lit(_BARE)), unescape(text(piece))).alias("text"),
    ))


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One formatted text per conversation, and the parts of it to learn from.

    `turns` has conv_id, turn, role and text.  Returns (conv_id, formatted, loss):
    `loss` lists the texts of role `learn_from` as (begin, length) in bytes of the
    UTF-8 text.  Turns come in order of `turn`, ties by role and text; repeated
    rows are turns of their own.  Null roles and texts count as empty, and turns
    with a null conv_id form one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    plain = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    written = plain.withColumn("written", F.when(
        parse(render_turn(F.col("role"), F.col("text"))) == F.array(F.struct("role", "text")), F.col("text")
    ).otherwise(escape(F.col("text"))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = written.select(
        "conv_id", "role", "text", "written", render_turn(F.col("role"), F.col("written")).alias("piece"),
        F.row_number().over(order).alias("n"),
    ).withColumn("upto", F.sum(F.octet_length("piece")).over(Window.partitionBy("conv_id").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)))
    size = F.octet_length("written")
    span = F.struct((F.col("upto") - len(END) - size).alias("begin"), size.cast("long").alias("length"))
    whole = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "role", "text", "piece"))).alias("turns"),
        F.sort_array(F.collect_list(F.when(F.col("role") == learn_from, span))).alias("loss"),
    ).select("conv_id", "turns", "loss", F.array_join("turns.piece", "").alias("formatted"))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    same = F.when(parse(F.col("formatted")) == source, F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("not read back as written: conversation "), F.col("conv_id").cast("string")))
    )
    return whole.select("conv_id", same.alias("formatted"), "loss")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: (conv_id, turns, learned), the second with the texts under the loss mask."""
    content = F.col("formatted").cast("binary")
    return formatted.select(
        "conv_id", "formatted", parse(F.col("formatted")).alias("turns"),
        F.transform("loss", lambda s: unescape(
            F.substring(content, s["begin"].cast("int") + 1, s["length"].cast("int")).cast("string")
        )).alias("learned"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what the formatted text reads back to.

    One row per conversation: conv_id, n_turns, turns_sha256 (role, newline, text,
    newline for each turn), loss_chars and loss_sha256 (the learned texts end to
    end) and formatted_chars.
    """
    back = read_conversations(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
