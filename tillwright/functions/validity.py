"""Invalid-cell detection shared by every cleaning rule."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text a source writes in place of a missing value.
MISSING_TEXT = "None"

# Error tokens each source writes into a cell it could not fill.
BATCH_SALE_TOKENS = ("DATE_ERROR", "STORE_ERROR", "PRODUCT_ERROR", "QUANTITY_ERROR", "REVENUE_ERROR")
STREAM_SALE_TOKENS = ("TIMESTAMP_ERROR", "STORE_ERROR", "PRODUCT_ERROR", "QUANTITY_ERROR", "REVENUE_ERROR")
STORE_TOKENS = ("STORE_ERROR", "LOCATION_ERROR", "DEMOGRAPHICS_ERROR")

# Characters stripped from both ends of a text cell.
WHITESPACE = " \t\n\r\f\u000b"


def trim_ws(col: Column | str) -> Column:
    """Strip outer white space (space, tab, line breaks, form feed)."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def blank_to_null(col: Column | str) -> Column:
    """Trimmed text, or null when nothing is left."""
    t = trim_ws(col)
    return F.when(t != "", t)


def is_placeholder(col: Column | str, tokens: Iterable[str]) -> Column:
    """True for null, empty, ``None`` or one of ``tokens``; exact and case-sensitive.

    Never null itself, so it can be combined with ``|`` and ``~`` safely.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    return c.isNull() | (text == "") | text.isin(MISSING_TEXT, *tokens)


def is_valid(col: Column | str, tokens: Iterable[str]) -> Column:
    return ~is_placeholder(col, tokens)
