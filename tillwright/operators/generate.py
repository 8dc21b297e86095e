"""Test-input generators as Spark jobs: every value is a pure function of a row key and
a seed (a 64-bit hash), so generated tables are reproducible, any size, and built in
parallel from whatever DataFrame supplies the keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cell dirt rates of the sources: 5% missing, 2.5% empty, 5% error token.
SOURCE_RATES = (0.05, 0.025, 0.05)

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Words for generated store names and addresses, mixing Spanish and English.
NAME_WORDS = ("Alameda", "Núñez", "Álamo", "Harbor", "Sierra", "Maple", "Castillo", "Riverside",
              "Peña", "Summit", "Olivar", "Granite", "Montaña", "Willow", "Ibáñez", "Crescent")
NAME_SUFFIXES = ("S.L.", "Ltd", "y Asociados", "Group", "Hermanos", "Inc", "Comercial", "Market")
STREET_WORDS = ("Mayor", "Oak", "Sol", "Pine", "Luna", "Elm", "Real", "Cedar", "Paz", "Lake")
STREET_KINDS = ("Calle", "Avenida", "Street", "Road", "Paseo", "Lane")


def _hash(seed: int, salt: str, keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(k) for k in keys])


def _uniform(seed: int, salt: str, keys: Sequence[str], n: int) -> Column:
    """An integer in [0, n) from the keys."""
    return F.pmod(_hash(seed, salt, keys), F.lit(n))


def _pick(words: Sequence[str], seed: int, salt: str, keys: Sequence[str]) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (_uniform(seed, salt, keys, len(words)) + 1).cast("int"))


def inject_errors(df: DataFrame, tokens: dict[str, str], keys: Sequence[str],
                  rates: tuple[float, float, float] = SOURCE_RATES, seed: int = 0,
                  missing: str | None = "None") -> DataFrame:
    """Dirty the ``tokens`` columns cell by cell: with the three ``rates``, a cell becomes
    ``missing`` (the text a source writes for a null; ``None`` for a real null), empty, or
    its column's error token. Cells are decided independently from the row ``keys``."""
    p_missing, p_empty, p_token = rates
    scale = 1_000_000
    cuts = [int(round(x * scale)) for x in (p_missing, p_missing + p_empty, p_missing + p_empty + p_token)]
    out = {}
    for col, token in tokens.items():
        u = _uniform(seed, f"dirt:{col}", keys, scale)
        value = F.col(col).cast("string")
        out[col] = (F.when(u < cuts[0], F.lit(missing)).when(u < cuts[1], F.lit(""))
                    .when(u < cuts[2], F.lit(token)).otherwise(value))
    return df.withColumns(out)


def generate_sales(seeds: DataFrame, keys: Sequence[str], start: date = date(2024, 1, 1), days: int = 731,
                   stores: int = 100, seed: int = 0, dirty: bool = True) -> DataFrame:
    """One sale per seed row, as CSV text: a day in ``[start, start+days)``, a store in
    1..``stores``, a product code ``AAA-000``, 1-50 units and 10.00-1000.00 revenue."""
    code = F.concat(
        *[F.substring(F.lit(LETTERS), (_uniform(seed, f"letter{i}", keys, 26) + 1).cast("int"), F.lit(1))
          for i in range(3)],
        F.lit("-"),
        F.lpad(_uniform(seed, "digits", keys, 1000).cast("string"), 3, "0"),
    )
    sales = seeds.select(
        F.date_format(F.date_add(F.lit(start), _uniform(seed, "day", keys, days).cast("int")), "yyyy-MM-dd")
        .alias("date"),
        (_uniform(seed, "store", keys, stores) + 1).cast("string").alias("store_ID"),
        code.alias("product_ID"),
        (_uniform(seed, "quantity", keys, 50) + 1).cast("string").alias("quantity_Sold"),
        ((_uniform(seed, "cents", keys, 99_001) + 1000).cast("decimal(18,0)") / 100).cast("decimal(18,2)")
        .cast("string").alias("revenue"),
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
    )
    key_alias = [f"_k{i}" for i in range(len(keys))]
    if dirty:
        sales = inject_errors(sales, {
            "date": "DATE_ERROR", "store_ID": "STORE_ERROR", "product_ID": "PRODUCT_ERROR",
            "quantity_Sold": "QUANTITY_ERROR", "revenue": "REVENUE_ERROR",
        }, key_alias, seed=seed)
    return sales.drop(*key_alias)


def generate_stores(seeds: DataFrame, key: str, seed: int = 0, dirty: bool = True) -> DataFrame:
    """One store per seed row keyed by ``key``: a company name, a street address and the
    position text ``(latitude,longitude)`` with six decimals."""
    k = [key]
    lat = (_uniform(seed, "lat", k, 180_000_001) - 90_000_000).cast("double") / 1e6
    lon = (_uniform(seed, "lon", k, 360_000_001) - 180_000_000).cast("double") / 1e6
    stores = seeds.select(
        F.col(key).cast("bigint").alias("store_id"),
        F.concat_ws(" ", _pick(NAME_WORDS, seed, "name", k), _pick(NAME_SUFFIXES, seed, "suffix", k))
        .alias("store_name"),
        F.concat_ws(" ", _pick(STREET_KINDS, seed, "kind", k), _pick(STREET_WORDS, seed, "street", k),
                    (_uniform(seed, "number", k, 300) + 1).cast("string")).alias("location"),
        F.format_string("(%.6f,%.6f)", lat, lon).alias("demographics"),
    )
    if dirty:
        stores = inject_errors(stores, {"store_name": "STORE_ERROR", "location": "LOCATION_ERROR",
                                        "demographics": "DEMOGRAPHICS_ERROR"}, ["store_id"], seed=seed)
    return stores


def _json_field(name: str, text: Column, quoted: bool, token: str, u: Column, cuts: list[int]) -> Column:
    valid = F.concat(F.lit('"'), text, F.lit('"')) if quoted else text
    value = (F.when(u < cuts[0], F.lit("null")).when(u < cuts[1], F.lit('""'))
             .when(u < cuts[2], F.lit(f'"{token}"')).otherwise(valid))
    return F.concat(F.lit(f'"{name}": '), value)


def generate_sale_messages(seeds: DataFrame, keys: Sequence[str], start: date = date(2024, 1, 1),
                           days: int = 731, stores: int = 100, seed: int = 0,
                           rates: tuple[float, float, float] = SOURCE_RATES,
                           keep: Sequence[str] = ()) -> DataFrame:
    """One sale message ``value`` (JSON text) per seed row, as the sales topic carries it:
    the sale time in epoch milliseconds (never dirty), then store, product, quantity and
    revenue, each independently a JSON ``null``, ``""`` or its error token at ``rates``.
    ``keep`` names seed columns to carry along (an offset, for instance)."""
    scale = 1_000_000
    p0, p1, p2 = rates
    cuts = [int(round(x * scale)) for x in (p0, p0 + p1, p0 + p1 + p2)]
    start_ms = F.unix_millis(F.lit(start).cast("timestamp"))
    sale_ms = start_ms + _uniform(seed, "millis", keys, days * 86_400_000)
    code = F.concat(
        *[F.substring(F.lit(LETTERS), (_uniform(seed, f"letter{i}", keys, 26) + 1).cast("int"), F.lit(1))
          for i in range(3)],
        F.lit("-"),
        F.lpad(_uniform(seed, "digits", keys, 1000).cast("string"), 3, "0"),
    )
    cents = (_uniform(seed, "cents", keys, 99_001) + 1000).cast("decimal(18,0)") / 100
    parts = [
        _json_field("store_id", (_uniform(seed, "store", keys, stores) + 1).cast("string"), False, "STORE_ERROR",
                    _uniform(seed, "dirt:store_id", keys, scale), cuts),
        _json_field("product_id", code, True, "PRODUCT_ERROR", _uniform(seed, "dirt:product_id", keys, scale), cuts),
        _json_field("quantity_sold", (_uniform(seed, "quantity", keys, 50) + 1).cast("string"), False,
                    "QUANTITY_ERROR", _uniform(seed, "dirt:quantity_sold", keys, scale), cuts),
        _json_field("revenue", cents.cast("decimal(18,2)").cast("string"), False, "REVENUE_ERROR",
                    _uniform(seed, "dirt:revenue", keys, scale), cuts),
    ]
    body = F.concat(F.lit('{"timestamp": '), sale_ms.cast("string"), F.lit(", "),
                    F.concat_ws(", ", *parts), F.lit("}"))
    return seeds.select(*keep, body.alias("value"), sale_ms.alias("sale_millis"))
