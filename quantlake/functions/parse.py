"""Guarded parsers for the string fields of raw messages.

Spark's own casts accept more than the message formats allow (a bare year is a
valid timestamp, ``1d`` a valid double), so every parse is guarded by a regular
expression that states the accepted format exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date and time, optional fraction, optional Z or +-hh:mm offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"

# A decimal number with an optional exponent; no NaN, no infinity, no blanks.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# An integer such as an epoch in milliseconds.
INTEGER = r"^[+-]?\d+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_to_utc(c) -> Column:
    """ISO 8601 text to a UTC timestamp; an offset is converted, none means UTC.
    Anything else, epoch numbers included, gives NULL."""
    s = col_of(c)
    return F.when(s.rlike(ISO_DATETIME), s.try_cast("timestamp"))


def is_decimal(c) -> Column:
    return col_of(c).rlike(DECIMAL_NUMBER)


def decimal_or_null(c) -> Column:
    """Decimal text to DOUBLE, NULL when the text is not a decimal number."""
    s = col_of(c)
    return F.when(s.rlike(DECIMAL_NUMBER), s.try_cast("double"))


def round_written(c, places: int) -> Column:
    """Round decimal text half to even at ``places`` on the decimal as written
    (0.125 gives 0.12 and 2.675 gives 2.68 at two places), then as DOUBLE."""
    return F.bround(col_of(c).try_cast("decimal(38,18)"), places).cast("double")


def epoch_millis_to_ts(c) -> Column:
    return F.timestamp_millis(col_of(c).cast("long"))


# RFC 2822 dates: optional weekday, day, month name, year, time, zone.
_RFC2822 = (r"^\s*(?:[A-Za-z]{3},\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+"
            r"(\d{1,2}):(\d{2})(?::(\d{2}))?\s*([+-]\d{4}|[A-Za-z]{1,3})?\s*$")

# Month abbreviations of RFC 2822 and their numbers.
_MONTHS = {"jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
           "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12}

# The named zones RFC 2822 defines, as fixed offsets (EST is always -05:00).
_ZONES = {"UT": "+00:00", "GMT": "+00:00", "UTC": "+00:00", "Z": "+00:00",
          "EST": "-05:00", "EDT": "-04:00", "CST": "-06:00", "CDT": "-05:00",
          "MST": "-07:00", "MDT": "-06:00", "PST": "-08:00", "PDT": "-07:00"}


def rfc2822_to_utc(c) -> Column:
    """RFC 2822 date text to a UTC timestamp.  Numeric offsets and the named
    zones above are applied; no zone means UTC.  Anything else gives NULL."""
    s = col_of(c)

    def g(i):
        return F.regexp_extract(s, _RFC2822, i)

    month = F.lower(g(2))
    month_no = F.when(F.lit(False), F.lit(None))
    for name, no in _MONTHS.items():
        month_no = month_no.when(month == name, F.lit(no))
    zone = F.upper(g(7))
    offset = F.when(zone == "", F.lit("+00:00")).when(
        zone.rlike(r"^[+-]\d{4}$"), F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
    for name, off in _ZONES.items():
        offset = offset.when(zone == name, F.lit(off))
    text = F.format_string(
        "%s-%02d-%02dT%02d:%s:%s%s",
        g(3), month_no, g(1).cast("int"), g(4).cast("int"), g(5),
        F.when(g(6) == "", F.lit("00")).otherwise(g(6)), offset)
    ok = s.rlike(_RFC2822) & month_no.isNotNull() & offset.isNotNull()
    return F.when(ok, text.try_cast("timestamp"))


def utc_iso_text(ts) -> Column:
    """``YYYY-MM-DDTHH:MM:SS``, then ``.ffffff`` only when the microseconds are
    non-zero, then ``+00:00``: the UTC text form hashed into article ids."""
    t = col_of(ts)
    micros = F.pmod(F.unix_micros(t), F.lit(1_000_000))
    return F.concat(
        F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit("")),
        F.lit("+00:00"),
    )


def article_id(source, title, ts) -> Column:
    """First 16 hex digits of SHA-256 over ``source:title:utc-time``."""
    text = F.concat_ws(":", col_of(source), col_of(title), utc_iso_text(ts))
    return F.substring(F.sha2(text, 256), 1, 16)
