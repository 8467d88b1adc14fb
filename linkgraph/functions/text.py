"""Text scalars: byte limits, UTF-8 handling and title folding.

Titles and category names are compared exactly, by bytes.  Spark's default
``UTF8_BINARY`` strings already compare that way, so no collation is applied;
the byte limit of the production schema is checked with ``octet_length``.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgraph.functions.shipping import ship_by_value

ship_by_value(__name__)

MAX_TITLE_BYTES = 255


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_bytes(c) -> Column:
    """Length of the UTF-8 encoding, in bytes."""
    return F.octet_length(_col(c))


def fits_title(c) -> Column:
    """Non-null and at most 255 UTF-8 bytes."""
    c = _col(c)
    return c.isNotNull() & (utf8_bytes(c) <= MAX_TITLE_BYTES)


def bytes_to_text(c) -> Column:
    """Binary column to text, keeping the bytes."""
    return _col(c).cast("string")


def text_columns(df: DataFrame) -> DataFrame:
    """``df`` with its binary columns as text; databases often export names and times as bytes."""
    binary = [f.name for f in df.schema if f.dataType.typeName() == "binary"]
    return df.withColumns({name: bytes_to_text(name) for name in binary})


def decode_utf8(c, strict: bool = True) -> Column:
    """Decode bytes as UTF-8; invalid bytes fail the query, or become U+FFFD."""
    s = _col(c).cast("string")
    return F.validate_utf8(s) if strict else F.make_valid_utf8(s)


def encode_utf8(c) -> Column:
    """Text to its UTF-8 bytes, for byte comparison against binary columns."""
    return F.encode(_col(c), "UTF-8")


def _fold(title: str | None) -> str | None:
    if title is None:
        return None
    s = unicodedata.normalize("NFC", title).replace(" ", "_").strip("_")
    return s.lower()


@F.pandas_udf(T.StringType())
def fold_title(titles: pd.Series) -> pd.Series:
    """Folded form of a title: NFC, spaces to underscores, outer underscores
    removed, then Unicode default lower case.  Used only for reports; all
    matching elsewhere stays exact."""
    return titles.map(_fold)


def _plain(title: str | None) -> str | None:
    if title is None:
        return None
    s = unicodedata.normalize("NFC", title).replace(" ", "_").strip("_")
    first = s[:1].upper()
    return first + s[1:] if len(first) == 1 else s


@F.pandas_udf(T.StringType())
def plain_title(titles: pd.Series) -> pd.Series:
    """The form in which a wiki stores a title: NFC, spaces to underscores, outer
    underscores removed, first letter in upper case where that is one character."""
    return titles.map(_plain)
