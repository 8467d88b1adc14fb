"""Column-level scalar functions (time parsing, byte-exact text handling)."""

from linkgraph.functions.text import (
    bytes_to_text,
    decode_utf8,
    encode_utf8,
    fits_title,
    fold_title,
    text_columns,
    utf8_bytes,
)
from linkgraph.functions.time import (
    epoch_seconds,
    iso_timestamp,
    parse_touched,
    seconds_between,
    touched_is_valid,
    utc_day_start,
)

__all__ = [
    "bytes_to_text",
    "decode_utf8",
    "encode_utf8",
    "epoch_seconds",
    "fits_title",
    "fold_title",
    "iso_timestamp",
    "parse_touched",
    "seconds_between",
    "text_columns",
    "touched_is_valid",
    "utc_day_start",
    "utf8_bytes",
]
