"""Licence notices in documents, by a positional index of their rarest words.

Each known notice is a template.  Its words that are rarest in the corpus are its index
entries, with their places in the notice.  Where a document has such a word, the notice
would begin that many words earlier; two rare words that agree on the beginning make a
candidate, and the notice's key phrase must then stand in its place.  A document is judged
within its own row, so the texts are never shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Label, notice and the phrase in it that no other licence has.
NOTICES = (
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files", "obtaining a copy of this software and associated documentation files"),
    ("apache-2", "licensed under the apache license version 2.0", "apache license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl", "it under the terms of the gnu general public license as published by the free software foundation",
     "gnu general public license as published by"),
    ("lgpl", "it under the terms of the gnu lesser general public license as published by the free software foundation",
     "gnu lesser general public license"),
    ("agpl", "it under the terms of the gnu affero general public license as published by the free software foundation",
     "gnu affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2.0", "mozilla public license v 2"),
    ("cc-by-nc", "licensed under cc by nc 4.0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4.0", "cc by sa"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4.0 international license",
     "creative commons attribution noncommercial"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4.0 international license",
     "creative commons attribution sharealike"),
    ("cc-by", "licensed under a creative commons attribution 4.0 international license", "creative commons attribution 4"),
)
#: Phrases that are enough for a label wherever they stand.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Index entries of a notice, and how many must agree on where it begins.
RAREST, AGREE = 3, 2
#: In a candidate's number, the notice comes before the lowest bits, which hold the place and a margin for places before the text.
PLACE_BITS, MARGIN = 40, 1024


def _words(text: str) -> list[str]:
    return re.findall(r"[0-9a-z]+", text)


def _plain(text: Column) -> Column:
    """The words of a text, A-Z in lower case, with one blank before, between and after them; a blank if there are none."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), NOT_WORD, " ")


def _blanks(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _phrase_places(plain: Column, phrase: str) -> Column:
    """How often a phrase stands in the words, and where it begins first and last."""
    part = F.lit(f" {phrase} ")
    after = _blanks(F.substring_index(plain, f" {phrase} ", -1))
    return F.when(F.contains(plain, part), F.struct(
        F.regexp_count(plain, F.lit(f" {phrase}(?= )")).cast("long").alias("n"),
        _blanks(F.substring_index(plain, f" {phrase} ", 1)).alias("first"),
        (_blanks(plain) - 1 - after - len(phrase.split())).alias("last"),
    ))


def word_index(docs: DataFrame, notices=NOTICES, rarest: int = RAREST) -> dict[str, list[tuple[int, int]]]:
    """(notice, place) postings of the rarest words of each notice, by the number of documents that have them.

    Words that no document has are no help and left out.  Read from all documents; the
    result is no larger than the notices.
    """
    vocabulary = sorted({w for _, text, _ in notices for w in _words(text)})
    found = F.array_intersect(F.split(_plain(F.col("text")), " "), F.array(*map(F.lit, vocabulary)))
    seen = dict(docs.select(F.explode(found).alias("word")).groupBy("word").count().collect())
    index: dict[str, list[tuple[int, int]]] = {}
    for i, (_, text, _) in enumerate(notices):
        words = _words(text)
        for word in sorted(seen.keys() & set(words), key=lambda w: (seen[w], w))[:rarest]:
            index.setdefault(word, []).extend((i, at) for at, w in enumerate(words) if w == word)
    return index


def _beginnings(words: Column, index: dict) -> Column:
    """Where notices would begin by each indexed word of a text, sorted, as numbers of notice and place."""
    postings = F.create_map(*(x for word, places in index.items() for x in (
        F.lit(word), F.array(*(F.lit((i << PLACE_BITS) + MARGIN - at) for i, at in places))
    )))
    known = F.array(*map(F.lit, index))
    hits = F.filter(F.transform(words, lambda w, i: F.when(F.array_contains(known, w), F.struct(w.alias("word"), i.alias("at")))), lambda h: h.isNotNull())
    return F.array_sort(F.flatten(F.transform(hits, lambda h: F.transform(postings[h["word"]], lambda begin: begin + h["at"]))))


def _agreed(begins: Column, times: int) -> Column:
    """The numbers that come at least `times` times in a sorted array."""
    return F.array_distinct(F.filter(begins, lambda b, i: F.coalesce(F.get(begins, i - (times - 1)) == b, F.lit(False))))


def scan_licenses(docs: DataFrame, notices=NOTICES, phrases: dict[str, str] | None = None) -> DataFrame:
    """The licences that each document states.

    `docs` has doc_id and text; other columns are ignored.  Words are runs of digits,
    letters and characters outside ASCII, with A-Z in lower case.  A null or empty text
    has no words and no licence; rows that repeat are judged alike, one by one.

    Returns doc_id, n_words, n_base (places of `phrases`), first_word and last_word (the
    smallest and largest of their beginnings, counted in words from 0), base_labels (by
    `phrases` alone), labels (also by the notices) and score: 1 for a whole phrase or
    notice, less if only some of a notice's rare words are in their places, else 0.
    """
    phrases = PHRASES if phrases is None else phrases
    index = word_index(docs, notices)
    keys = [_words(key) for _, _, key in notices]
    offsets = [next(i for i in range(len(w)) if w[i:i + len(k)] == k) for k, w in zip(keys, (_words(text) for _, text, _ in notices))]
    key_words = F.array(*(F.array(*map(F.lit, k)) for k in keys))
    key_at = F.array(*map(F.lit, offsets))
    labels = F.array(*(F.lit(label) for label, _, _ in notices))
    notice = lambda begin: F.shiftright(begin, PLACE_BITS).cast("int")

    def verified(begin: Column) -> Column:
        at = begin.bitwiseAND((1 << PLACE_BITS) - 1) - MARGIN + F.get(key_at, notice(begin))
        key = F.get(key_words, notice(begin))
        return F.when(at >= 0, F.slice("words", (at + 1).cast("int"), F.size(key)) == key).otherwise(F.lit(False))

    none = F.array().cast("array<long>")
    plain = docs.select("doc_id", _plain(F.col("text")).alias("plain"))
    words = F.split(F.btrim("plain"), " ")
    places = F.filter(F.array(*(_phrase_places(F.col("plain"), p) for p in phrases)), lambda p: p.isNotNull())
    stated = F.filter(F.array(*(F.when(F.contains("plain", F.lit(f" {p} ")), F.lit(label)) for p, label in phrases.items())), lambda x: x.isNotNull())
    read = plain.select(
        "doc_id", (_blanks(F.col("plain")) - 1).alias("n_words"), places.alias("places"), F.array_sort(F.array_distinct(stated)).alias("base"),
        F.when(F.arrays_overlap(words, F.array(*map(F.lit, index))), words).alias("words") if index else F.lit(None).cast("array<string>").alias("words"),
    )
    begins = read.withColumn("begins", F.when(F.col("words").isNotNull(), _beginnings(F.col("words"), index)) if index else none)
    found = begins.withColumn("found", F.coalesce(F.filter(_agreed(F.col("begins"), AGREE), verified), none))
    whole = F.arrays_overlap("found", F.coalesce(_agreed(F.col("begins"), RAREST), none))
    own = F.transform("found", lambda begin: F.get(labels, notice(begin)))
    return found.select(
        "doc_id", "n_words",
        F.aggregate("places", F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["last"])).alias("last_word"),
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", own)), ",").alias("labels"),
        F.when((F.size("base") > 0) | whole, 1.0).when(F.size("found") > 0, AGREE / RAREST).otherwise(0.0).alias("score"),
    )
