"""Typed readers for text cells. A cell that does not parse becomes null (never an error),
so junk is handled the same way as a missing value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INTEGER_RE = r"^-?[0-9]{1,18}$"
MONEY_RE = r"^-?[0-9]+(\.[0-9]{1,2})?$"
DIGITS_RE = r"^[0-9]+$"
PLAIN_DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Largest epoch-millisecond value that a timestamp holds (it counts microseconds in 64 bits).
MAX_EPOCH_MILLIS = (2**63 - 1) // 1000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_iso_date(col: Column | str) -> Column:
    """A real calendar date written exactly ``YYYY-MM-DD``, else null."""
    c = _c(col)
    return F.when(c.rlike(ISO_DATE_RE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_integer(col: Column | str) -> Column:
    """An optional minus sign and up to 18 digits, as bigint, else null."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_RE), c.try_cast("bigint"))


def parse_money(col: Column | str) -> Column:
    """An optional minus sign, digits and at most two decimals, read exactly, else null."""
    c = _c(col)
    return F.when(c.rlike(MONEY_RE), c.try_cast(MONEY))


def money_from_double(col: Column | str) -> Column:
    """A decoded JSON number rounded half-up to cents; NaN, infinities and overflow give null.

    The cast goes through the number's shortest decimal text, so ``2.675`` gives 2.68.
    """
    c = _c(col)
    return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c.try_cast(MONEY))


def parse_epoch_millis_text(col: Column | str) -> Column:
    """Epoch-millisecond digits as a long, else null (also where a timestamp cannot hold them)."""
    c = _c(col)
    n = F.when(c.rlike(DIGITS_RE), c.try_cast("bigint"))
    return F.when(n <= F.lit(MAX_EPOCH_MILLIS), n)


def from_epoch_millis(col: Column | str) -> Column:
    """Epoch milliseconds (long) to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(_c(col))


def midnight_utc(date_col: Column | str) -> Column:
    """The instant of midnight UTC at the start of a date, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(_c(date_col)).cast("bigint") * F.lit(86400))


def parse_plain_decimal(col: Column | str) -> Column:
    """Trimmed text holding a plain decimal number (``-3.705``), as double, else null."""
    c = F.trim(_c(col), F.lit(" \t\n\r\f\u000b"))
    return F.when(c.rlike(PLAIN_DECIMAL_RE), c.try_cast("double"))
