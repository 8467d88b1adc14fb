"""Time scalars: dump timestamps, signed gaps and ISO rendering.

Dump touch times are 14 digits ``yyyyMMddHHmmss`` in UTC.  They are parsed with
an explicit zone and compared through ``unix_seconds``, so results never depend
on the session time zone (a local zone with daylight saving would otherwise turn
a one-hour gap into two).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOUCHED_DIGITS = r"^[0-9]{14}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def touched_is_valid(c) -> Column:
    """True when the text is exactly 14 digits forming a real UTC date-time."""
    c = _col(c)
    return c.isNotNull() & c.rlike(TOUCHED_DIGITS) & parse_touched(c).isNotNull()


def parse_touched(c) -> Column:
    """Read ``yyyyMMddHHmmss`` as a UTC timestamp; null when it is not a real time.

    All zeros, 31 February, month 13, short or punctuated text all give null.
    """
    c = _col(c)
    parsed = F.try_to_timestamp(F.concat(c, F.lit("+0000")), F.lit("yyyyMMddHHmmssZ"))
    return F.when(c.rlike(TOUCHED_DIGITS), parsed)


def epoch_seconds(c) -> Column:
    """Whole seconds since the epoch of a timestamp."""
    return F.unix_seconds(_col(c))


def seconds_between(start, end) -> Column:
    """``end - start`` in whole seconds, independent of the session zone."""
    return epoch_seconds(end) - epoch_seconds(start)


def iso_timestamp(c) -> Column:
    """ISO-8601 text without zone; a fraction only when it is non-zero.

    Formatting follows the session zone, which the entry points pin to UTC.
    """
    c = _col(c)
    whole = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(c) % 1_000_000
    return F.when(micros == 0, whole).otherwise(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def utc_day_start(date_col) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    d = _col(date_col)
    return F.to_timestamp(F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(" 00:00:00+0000")),
                          "yyyy-MM-dd HH:mm:ssZ")
