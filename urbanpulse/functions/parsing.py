"""Column expressions that turn landed text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day hour:minute, four-digit year, one or two digits elsewhere, no seconds
MINUTE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})$"
# the same with exactly two digits per field (yyyy-MM-dd HH:mm)
PADDED_MINUTE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value) -> Column:
    """A wall-clock ``timestamp_ntz`` literal from a naive datetime (or NULL).

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def is_blank(c: Column | str) -> Column:
    """NULL or empty text (blanks are content, not emptiness)."""
    c = col_(c)
    return c.isNull() | (c == F.lit(""))


def is_minute_text(c: Column | str, pattern: str = MINUTE_PATTERN) -> Column:
    """True when the text has the landed minute layout; NULL text gives False."""
    return F.coalesce(col_(c).rlike(pattern), F.lit(False))


def parse_minute(c: Column | str, pattern: str = MINUTE_PATTERN) -> Column:
    """A minute text as ``timestamp_ntz``; NULL when the layout or the date is invalid.

    It is read as a wall-clock time, so the session time zone never shifts it.
    """
    return F.when(is_minute_text(c, pattern), col_(c).try_cast("timestamp_ntz"))


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Lenient number text rounded half away from zero to ``decimal(precision, scale)``.

    Empty, ``-``, ``NaN`` and other unparseable text become NULL.  A parsed
    number too large for the declared type fails the job, as a declared column
    would reject it.
    """
    wide = col_(c).try_cast("decimal(38,18)")
    return wide.cast(f"decimal({precision},{scale})")


def round_to_integral(c: Column | str, type_name: str) -> Column:
    """Decimal text rounded half away from zero to ``int`` or ``bigint``.

    A plain cast would truncate and would reject ``12.0``; going through a
    wide decimal keeps ``1.2E3`` and ``-2.5`` right.
    """
    wide = col_(c).try_cast("decimal(38,18)")
    return F.round(wide, 0).cast(type_name)


def nullif_empty(c: Column | str) -> Column:
    c = col_(c)
    return F.when(c != F.lit(""), c)


def digits_and_dots(c: Column | str) -> Column:
    """Keeps digits and dots, read as a decimal: ``1~4mm`` is 14, ``-`` is NULL."""
    kept = F.regexp_replace(col_(c), r"[^0-9.]", "")
    return nullif_empty(kept).try_cast("decimal(18,6)")

