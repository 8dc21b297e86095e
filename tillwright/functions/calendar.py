"""Calendar buckets of a sale time. Week and month numbers carry no year, as the reports
merge years on purpose."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season labels by sale month: March-May, June-August, September-November; every other
# month, and a missing time, is winter.
SPRING, SUMMER, AUTUMN, WINTER = "Primavera", "Verano", "Otoño", "Invierno"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_of(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(micros_per_day)).cast("int"))


def week_of(ts: Column | str) -> Column:
    """ISO 8601 week number 1-53 of the UTC date; late December can be week 1."""
    return F.weekofyear(day_of(ts))


def month_of(ts: Column | str) -> Column:
    """Month number 1-12 of the UTC date."""
    return F.month(day_of(ts))


def season_of(ts: Column | str) -> Column:
    """Season label of the UTC month."""
    m = month_of(ts)
    return (
        F.when(m.between(3, 5), F.lit(SPRING))
        .when(m.between(6, 8), F.lit(SUMMER))
        .when(m.between(9, 11), F.lit(AUTUMN))
        .otherwise(F.lit(WINTER))
    )
