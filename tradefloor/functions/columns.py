"""Null-safe column helpers built only from Spark built-ins (JVM side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Exchange time zone of the bar feed: UTC+07:00, no daylight saving.
EXCHANGE_UTC_OFFSET_HOURS = 7


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(ts: str | Column, offset_hours: int = EXCHANGE_UTC_OFFSET_HOURS) -> Column:
    """Calendar date of a UTC instant read at a fixed UTC offset.

    Works on the instant's microseconds, so the answer does not depend on the
    session time zone.
    """
    micros = F.unix_micros(col_of(ts).cast("timestamp")) + F.lit(offset_hours * MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values, infinities among them, pass through."""
    x = col_of(c)
    return F.when(~F.isnan(x), x)


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields NULL for a zero or NULL denominator (ANSI-safe)."""
    return F.try_divide(num, den)


def strip(c: str | Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, NULL when nothing is left."""
    t = strip(c)
    return F.when(F.length(t) > 0, t)


def digits_only(c: str | Column) -> Column:
    """Keep only the digits 0-9 of a text (NULL stays NULL)."""
    return F.regexp_replace(col_of(c), r"[^0-9]", "")
