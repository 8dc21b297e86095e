"""Store positions and continent boxes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.functions.parsing import parse_plain_decimal

UNKNOWN = "Unknown"

# Continent boxes as (label, min latitude, max latitude, min longitude, max longitude),
# ends included. They overlap, so the first box holding a point wins.
CONTINENTS = (
    ("North America", 7, 83, -170, -50),
    ("South America", -55, 15, -90, -30),
    ("Europe", 35, 71, -25, 60),
    ("Africa", -35, 37, -20, 55),
    ("Asia", 0, 77, 25, 180),
    ("Oceania", -50, 10, 110, 180),
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def latitude_text(coordinates: Column | str) -> Column:
    """Text from the second character to before the first comma (to the end without one)."""
    c = _c(coordinates)
    comma = F.instr(c, ",")
    return F.when(comma > 0, F.substring(c, F.lit(2), comma - 2)).otherwise(F.substring(c, F.lit(2), F.length(c)))


def longitude_text(coordinates: Column | str) -> Column:
    """Text after the first comma without its last character; null without a comma."""
    c = _c(coordinates)
    comma = F.instr(c, ",")
    rest = F.substring(c, comma + 1, F.length(c))
    return F.when(comma > 0, F.substring(rest, F.lit(1), F.length(rest) - 1))


def parse_coordinates(coordinates: Column | str) -> Column:
    """``(lat,lon)`` text to a struct of two doubles; a part that is not a plain number is null."""
    return F.struct(
        parse_plain_decimal(latitude_text(coordinates)).alias("latitude"),
        parse_plain_decimal(longitude_text(coordinates)).alias("longitude"),
    )


def region_of(lat: Column | str, lon: Column | str, precision: str = "degree",
              boxes=CONTINENTS) -> Column:
    """Label of the first box holding the point, else ``Unknown`` (nulls included).

    ``precision="degree"`` truncates both values toward zero to whole degrees before the
    test (so 83.9 counts as 83 and -0.5 as 0); ``"exact"`` tests the values as they are.
    """
    la, lo = _c(lat), _c(lon)
    if precision == "degree":
        la, lo = la.try_cast("bigint"), lo.try_cast("bigint")
    elif precision != "exact":
        raise ValueError(f"precision must be 'degree' or 'exact', not {precision!r}")
    expr = None
    for label, lat_min, lat_max, lon_min, lon_max in boxes:
        inside = la.between(lat_min, lat_max) & lo.between(lon_min, lon_max)
        expr = F.when(inside, F.lit(label)) if expr is None else expr.when(inside, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN))
