"""Sales, time and geography reports over the unified sales and the store dimension.

Reports that group by a store attribute (location, continent) first sum the sales per
store, then join the much smaller per-store totals to the stores: the join handles one
row per store instead of one per sale, and partial aggregation absorbs hot stores before
any shuffle. Reports per time bucket instead filter the sales to known stores and sum
per bucket, since stores times buckets would not shrink the data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.calendar import day_of, month_of, season_of, week_of
from tillwright.functions.geo import parse_coordinates, region_of
from tillwright.functions.parsing import midnight_utc
from tillwright.operators.ranking import descending_rank
from tillwright.operators.relational import attach_detail, attach_dimension, deal_out, on_date, sort_desc, top_with_ties
from tillwright.plans.model import curate, store_attributes
from tillwright.session import materialize

TOTAL = "decimal(28,2)"
DEFAULT_DAY = date(2025, 3, 25)


def _rev_qty(prefix: str = "") -> list[Column]:
    return [
        F.sum(f"{prefix}revenue").alias("_revenue"),
        F.sum(f"{prefix}quantity").alias("_quantity"),
        F.count(F.lit(1)).alias("_sales"),
    ]


def _per_store(sales: DataFrame, **buckets: Column) -> DataFrame:
    """Partial totals per store (and optional buckets): revenue, quantity, sale count."""
    return sales.groupBy("store_id", *[c.alias(n) for n, c in buckets.items()]).agg(*_rev_qty())


def _known(per_store: DataFrame, stores: DataFrame) -> DataFrame:
    """Keep totals of stores present in the dimension."""
    return per_store.join(stores.select("store_id"), "store_id", "left_semi")


def _rollup(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("_revenue").cast(TOTAL).alias("total_revenue"),
        F.sum("_quantity").cast("bigint").alias("total_quantity_sold"),
    )


# Report functions on DataFrames.

def store_totals(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Per known store: sales, total_quantity, total_revenue."""
    return _known(_per_store(sales), stores).select(
        "store_id",
        F.col("_sales").alias("sales"),
        F.col("_quantity").cast("bigint").alias("total_quantity"),
        F.col("_revenue").cast(TOTAL).alias("total_revenue"),
    )


def top_stores(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores with the highest total revenue, ties kept, with their store attributes.
    The per-store totals are written once and read by both the maximum and the filter."""
    totals = materialize(store_totals(sales, stores).select("store_id", "total_revenue"), "store-totals")
    winners = top_with_ties(totals, "total_revenue")
    return attach_dimension(winners, store_attributes(stores), "store_id").select(
        "store_id", "total_revenue", "store_name", "location", "coordinates",
        "store_was_repaired", "store_loaded_at",
    )


def store_revenue_totals(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Every known store's totals with its revenue rank (ties share a rank). The totals
    (one row per store) are written once, as the rank reads them several times."""
    totals = materialize(store_totals(sales, stores), "store-totals")
    return descending_rank(totals, "total_revenue", "revenue_rank").select(
        "store_id", "sales", "total_quantity", "total_revenue", "revenue_rank"
    )


def units_on_date(sales: DataFrame, day: date = DEFAULT_DAY, match: str = "instant") -> DataFrame:
    """Units sold on a day, all stores. ``match="instant"`` sums sales stamped exactly at
    midnight UTC (a timestamp equality, as batch sales carry no time of day);
    ``match="day"`` sums the whole calendar day. No row when nothing matches."""
    return (on_date(sales, "sale_ts", day, match)
            .groupBy(midnight_utc(F.lit(day)).alias("sale_ts"))
            .agg(F.sum("quantity").cast("bigint").alias("total_sold")))


def product_totals(sales: DataFrame) -> DataFrame:
    # product_id is a key of curated sales, never null; saying so keeps this aggregate
    # identical wherever it is used, so one shuffle serves the maximum and the winners.
    return sales.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_sold"),
        F.sum("revenue").cast(TOTAL).alias("total_revenue"),
        F.count(F.lit(1)).alias("sales"),
    )


def top_products(sales: DataFrame) -> DataFrame:
    """Products with the most units, ties kept, one row per underlying sale."""
    # Written first, the few winners are known to be few, so no sale is shuffled to meet them.
    totals = materialize(product_totals(sales).select("product_id", "total_sold"), "product-totals")
    winners = materialize(top_with_ties(totals, "total_sold"), "top-products")
    return attach_detail(winners, sales, "product_id").select(
        "product_id", "total_sold", "sale_ts", "store_id", "quantity", "revenue", "was_repaired", "loaded_at"
    )


def days_as_sales(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """What known stores sold on each UTC day, as one sale at its midnight. No time bucket
    splits a day, so ``sales_by`` finds the same totals in these few rows."""
    days = sales_by_day_df(sales, stores)
    return days.select(midnight_utc("date_only").alias("sale_ts"), F.col("total_revenue").alias("revenue"),
                       F.col("total_quantity_sold").alias("quantity"))


def sales_by(sales: DataFrame, stores: DataFrame | None, name: str, bucket: Column) -> DataFrame:
    """Revenue and units per time bucket for sales of known stores, or for all of ``sales``
    without ``stores``.

    Stores times buckets are often nearly as many as the sales, so a per-store partial
    total would not shrink anything; the sales are filtered to known stores first (a
    semi-join the planner broadcasts when the store keys are small) and then summed per
    bucket, which partial aggregation reduces to a handful of rows per task.
    """
    known = sales if stores is None else _known(sales, stores)
    return known.groupBy(bucket.alias(name)).agg(
        F.sum("revenue").cast(TOTAL).alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
    )


def sales_by_day_df(sales: DataFrame, stores: DataFrame | None = None) -> DataFrame:
    return sales_by(sales, stores, "date_only", day_of("sale_ts"))


def sales_by_week_df(sales: DataFrame, stores: DataFrame | None = None) -> DataFrame:
    return sales_by(sales, stores, "week_of_year", week_of("sale_ts"))


def sales_by_month_df(sales: DataFrame, stores: DataFrame | None = None) -> DataFrame:
    return sales_by(sales, stores, "month", month_of("sale_ts"))


def sales_by_season_df(sales: DataFrame, stores: DataFrame | None = None) -> DataFrame:
    return sales_by(sales, stores, "season", season_of("sale_ts"))


def store_daily_revenue_df(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue and units per known store and UTC day. A store rarely sells twice a day, so the
    sales are dealt out by both before they are summed."""
    days = sales.select("store_id", day_of("sale_ts").alias("date_only"), "revenue", "quantity")
    dealt = deal_out(days, sales.count(), "store_id", "date_only")
    return _known(_rollup(dealt.withColumnsRenamed({"revenue": "_revenue", "quantity": "_quantity"}), "store_id", "date_only"), stores)


def location_totals(sales: DataFrame, stores: DataFrame) -> DataFrame:
    per_store = _per_store(sales)
    joined = per_store.join(stores.select("store_id", "location"), "store_id")
    return joined.groupBy("location").agg(F.sum("_revenue").cast(TOTAL).alias("total_revenue"))


def revenue_by_location_df(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per store address, largest first."""
    return sort_desc(location_totals(sales, stores), "total_revenue")


def top_locations_df(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Highest-revenue locations, ties kept, with every store at them (sales or not)."""
    winners = top_with_ties(materialize(location_totals(sales, stores), "location-totals"), "total_revenue")
    return attach_dimension(winners, store_attributes(stores), "location").select(
        "location", "total_revenue", "store_id", "store_name", "coordinates",
        "store_was_repaired", "store_loaded_at",
    )


def with_positions(stores: DataFrame) -> DataFrame:
    pos = parse_coordinates("coordinates")
    return stores.withColumns({"latitude": pos["latitude"], "longitude": pos["longitude"]})


def store_positions_df(stores: DataFrame) -> DataFrame:
    return with_positions(stores).select("store_id", "coordinates", "latitude", "longitude")


def store_continents_df(stores: DataFrame) -> DataFrame:
    s = with_positions(stores)
    return s.select(
        "store_id",
        region_of("latitude", "longitude", "degree").alias("continent_degree"),
        region_of("latitude", "longitude", "exact").alias("continent_exact"),
    )


def _store_continent(stores: DataFrame, precision: str) -> DataFrame:
    s = with_positions(stores)
    return s.select("store_id", region_of("latitude", "longitude", precision).alias("continent"))


def revenue_by_continent_df(sales: DataFrame, stores: DataFrame, precision: str = "degree") -> DataFrame:
    """Revenue per continent box of the store position, by continent name descending."""
    joined = _per_store(sales).join(_store_continent(stores, precision), "store_id")
    return (joined.groupBy("continent").agg(F.sum("_revenue").cast(TOTAL).alias("total_revenue"))
            .orderBy(F.col("continent").desc()))


def revenue_by_continent_and_season_df(sales: DataFrame, stores: DataFrame,
                                       precision: str = "degree") -> DataFrame:
    joined = _per_store(sales, season=season_of("sale_ts")).join(_store_continent(stores, precision), "store_id")
    return _rollup(joined, "continent", "season")


def orphan_store_sales_df(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store id absent from the dimension: its sale count and totals."""
    per_store = _per_store(sales).join(stores.select("store_id"), "store_id", "left_anti")
    return per_store.select(
        "store_id",
        F.col("_sales").alias("sales"),
        F.col("_quantity").cast("bigint").alias("total_quantity"),
        F.col("_revenue").cast(TOTAL).alias("total_revenue"),
    )


def product_revenue_ranking_df(sales: DataFrame) -> DataFrame:
    """Every product's revenue and units over both feeds with its revenue rank (ties
    share a rank), ranked without a single-partition window."""
    totals = materialize(product_totals(sales), "product-totals")
    return descending_rank(totals, "total_revenue", "revenue_rank").select(
        "product_id", "total_revenue", "total_sold", "sales", "revenue_rank")


def store_repair_rate_df(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Per store and feed: curated sales, how many were repaired, and the repaired share."""
    feeds = batch.withColumn("feed", F.lit("batch")).unionByName(stream.withColumn("feed", F.lit("stream")))
    counted = feeds.groupBy("store_id", "feed").agg(
        F.count(F.lit(1)).alias("sales"), F.count_if("was_repaired").alias("repaired_sales"))
    # Share rounded half-up to four decimals in integer arithmetic: exact, no float step.
    share = F.expr("CAST((repaired_sales * 20000 + sales) DIV (2 * sales) AS DECIMAL(10,0)) / 10000")
    return counted.withColumn("repaired_share", share.cast("decimal(5,4)"))


def daily_feed_reconciliation_df(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Per calendar day (UTC): curated sales and revenue of each feed and the revenue gap
    (batch minus stream), to spot days one feed missed. A day present in one feed only
    shows zeros for the other."""
    def per_day(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(day_of("sale_ts").alias("date_only")).agg(
            F.count(F.lit(1)).alias(f"{prefix}_sales"), F.sum("revenue").cast(TOTAL).alias(f"{prefix}_revenue"))

    # Both sides hold one row per day, so this full join is small whatever the volume.
    joined = per_day(batch, "batch").join(per_day(stream, "stream"), "date_only", "full")
    zero = F.lit(0).cast(TOTAL)
    return joined.select(
        "date_only",
        F.coalesce("batch_sales", F.lit(0)).alias("batch_sales"),
        F.coalesce("batch_revenue", zero).alias("batch_revenue"),
        F.coalesce("stream_sales", F.lit(0)).alias("stream_sales"),
        F.coalesce("stream_revenue", zero).alias("stream_revenue"),
        (F.coalesce("batch_revenue", zero) - F.coalesce("stream_revenue", zero)).cast(TOTAL).alias("revenue_gap"),
    )


# Queries over a folder of raw tables: the curated tables are built once, then reported on.

def daily_feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curate(spark, tables_dir)
    return daily_feed_reconciliation_df(c.batch.kept, c.stream.kept)


def product_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_revenue_ranking_df(curate(spark, tables_dir).sales)


def store_repair_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curate(spark, tables_dir)
    return store_repair_rate_df(c.batch.kept, c.stream.kept)


def top_stores_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curate(spark, tables_dir)
    return top_stores(c.sales, c.stores)


def units_on_date_query(spark: SparkSession, tables_dir: str, day: date = DEFAULT_DAY) -> DataFrame:
    return units_on_date(curate(spark, tables_dir).sales, day, "instant")


def units_on_day_query(spark: SparkSession, tables_dir: str, day: date = DEFAULT_DAY) -> DataFrame:
    return units_on_date(curate(spark, tables_dir).sales, day, "day")


def top_products_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products(curate(spark, tables_dir).sales)


def sales_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curate(spark, tables_dir)
    return sales_by_day_df(c.sales, c.stores)


def sales_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curate(spark, tables_dir)
    return sales_by_week_df(c.sales, c.stores)


def sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curate(spark, tables_dir)
    return sales_by_month_df(c.sales, c.stores)


def sales_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curate(spark, tables_dir)
    return sales_by_season_df(c.sales, c.stores)


def revenue_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curate(spark, tables_dir)
    return revenue_by_location_df(c.sales, c.stores)


def revenue_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curate(spark, tables_dir)
    return revenue_by_continent_df(c.sales, c.stores, "degree")


def revenue_by_continent_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curate(spark, tables_dir)
    return revenue_by_continent_df(c.sales, c.stores, "exact")


def top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curate(spark, tables_dir)
    return top_locations_df(c.sales, c.stores)


def store_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_positions_df(curate(spark, tables_dir).stores)


def store_continents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_continents_df(curate(spark, tables_dir).stores)


def orphan_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curate(spark, tables_dir)
    return orphan_store_sales_df(c.sales, c.stores)


def store_revenue_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curate(spark, tables_dir)
    return store_revenue_totals(c.sales, c.stores)


def product_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_totals(curate(spark, tables_dir).sales)


def store_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curate(spark, tables_dir)
    return store_daily_revenue_df(c.sales, c.stores)


def revenue_by_continent_and_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curate(spark, tables_dir)
    return revenue_by_continent_and_season_df(c.sales, c.stores)


# DuckDB SQL stating the same rules, one statement per report, over the raw tables.
def _report_sql() -> dict[str, str]:
    from tillwright.plans.batch_sales import CLEAN_BATCH_SALES_SQL
    from tillwright.plans.model import ENRICHED_SALES_SQL, UNIFIED_SALES_SQL
    from tillwright.plans.stores import CLEAN_STORES_SQL
    from tillwright.plans.stream_sales import CLEAN_STREAM_SALES_SQL

    base = f"""WITH sales AS ({UNIFIED_SALES_SQL}), stores AS ({CLEAN_STORES_SQL}),
enriched AS ({ENRICHED_SALES_SQL}),
positioned AS (
  SELECT store_id,
    CASE WHEN regexp_full_match(trim(lat_text), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(lat_text) AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(trim(lon_text), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(lon_text) AS DOUBLE) END AS longitude
  FROM (SELECT store_id,
          CASE WHEN instr(coordinates, ',') > 0 THEN substring(coordinates, 2, instr(coordinates, ',') - 2)
               ELSE substring(coordinates, 2) END AS lat_text,
          CASE WHEN instr(coordinates, ',') > 0
               THEN substring(substring(coordinates, instr(coordinates, ',') + 1), 1,
                              length(substring(coordinates, instr(coordinates, ',') + 1)) - 1) END AS lon_text
        FROM stores) p
)"""

    def continent(lat: str, lon: str) -> str:
        return f"""CASE WHEN {lat} BETWEEN 7 AND 83 AND {lon} BETWEEN -170 AND -50 THEN 'North America'
          WHEN {lat} BETWEEN -55 AND 15 AND {lon} BETWEEN -90 AND -30 THEN 'South America'
          WHEN {lat} BETWEEN 35 AND 71 AND {lon} BETWEEN -25 AND 60 THEN 'Europe'
          WHEN {lat} BETWEEN -35 AND 37 AND {lon} BETWEEN -20 AND 55 THEN 'Africa'
          WHEN {lat} BETWEEN 0 AND 77 AND {lon} BETWEEN 25 AND 180 THEN 'Asia'
          WHEN {lat} BETWEEN -50 AND 10 AND {lon} BETWEEN 110 AND 180 THEN 'Oceania'
          ELSE 'Unknown' END"""

    degree = continent("CAST(trunc(latitude) AS BIGINT)", "CAST(trunc(longitude) AS BIGINT)")
    exact = continent("latitude", "longitude")
    season = """CASE WHEN month(sale_ts) BETWEEN 3 AND 5 THEN 'Primavera' WHEN month(sale_ts) BETWEEN 6 AND 8 THEN 'Verano'
          WHEN month(sale_ts) BETWEEN 9 AND 11 THEN 'Otoño' ELSE 'Invierno' END"""
    totals = "sum(revenue) AS total_revenue, sum(quantity) AS total_quantity_sold"
    store_totals = "(SELECT store_id, sum(revenue) AS total_revenue FROM enriched GROUP BY store_id)"
    location_totals = "(SELECT location, sum(revenue) AS total_revenue FROM enriched GROUP BY location)"
    product_totals = "(SELECT product_id, sum(quantity) AS total_sold FROM sales GROUP BY product_id)"
    return {
        "unified_sales": UNIFIED_SALES_SQL,
        "enriched_sales": ENRICHED_SALES_SQL,
        "top_stores": f"""{base}
SELECT t.store_id, t.total_revenue, s.store_name, s.location, s.coordinates,
       s.was_repaired AS store_was_repaired, s.loaded_at AS store_loaded_at
FROM {store_totals} t JOIN stores s USING (store_id)
WHERE t.total_revenue = (SELECT max(total_revenue) FROM {store_totals} m)""",
        "units_on_date": f"""{base}
SELECT TIMESTAMP '2025-03-25 00:00:00' AS sale_ts, sum(quantity) AS total_sold FROM sales
WHERE sale_ts = TIMESTAMP '2025-03-25 00:00:00' HAVING count(*) > 0""",
        "units_on_day": f"""{base}
SELECT TIMESTAMP '2025-03-25 00:00:00' AS sale_ts, sum(quantity) AS total_sold FROM sales
WHERE sale_ts >= TIMESTAMP '2025-03-25 00:00:00' AND sale_ts < TIMESTAMP '2025-03-26 00:00:00'
HAVING count(*) > 0""",
        "top_products": f"""{base}
SELECT s.product_id, t.total_sold, s.sale_ts, s.store_id, s.quantity, s.revenue, s.was_repaired, s.loaded_at
FROM sales s JOIN {product_totals} t USING (product_id)
WHERE t.total_sold = (SELECT max(total_sold) FROM {product_totals} m)""",
        "product_units": f"""{base}
SELECT product_id, sum(quantity) AS total_sold, sum(revenue) AS total_revenue, count(*) AS sales
FROM sales GROUP BY product_id""",
        "sales_by_day": f"{base}\nSELECT CAST(sale_ts AS DATE) AS date_only, {totals} FROM enriched GROUP BY 1",
        "sales_by_week": f"{base}\nSELECT weekofyear(sale_ts) AS week_of_year, {totals} FROM enriched GROUP BY 1",
        "sales_by_month": f"{base}\nSELECT month(sale_ts) AS month, {totals} FROM enriched GROUP BY 1",
        "sales_by_season": f"{base}\nSELECT {season} AS season, {totals} FROM enriched GROUP BY 1",
        "store_daily_revenue": f"""{base}
SELECT store_id, CAST(sale_ts AS DATE) AS date_only, {totals} FROM enriched GROUP BY 1, 2""",
        "revenue_by_location": f"{base}\nSELECT * FROM {location_totals} l ORDER BY total_revenue DESC",
        "top_locations": f"""{base}
SELECT l.location, l.total_revenue, s.store_id, s.store_name, s.coordinates,
       s.was_repaired AS store_was_repaired, s.loaded_at AS store_loaded_at
FROM {location_totals} l JOIN stores s USING (location)
WHERE l.total_revenue = (SELECT max(total_revenue) FROM {location_totals} m)""",
        "revenue_by_continent": f"""{base}
SELECT {degree} AS continent, sum(revenue) AS total_revenue
FROM enriched JOIN positioned USING (store_id) GROUP BY 1 ORDER BY 1 DESC""",
        "revenue_by_continent_exact": f"""{base}
SELECT {exact} AS continent, sum(revenue) AS total_revenue
FROM enriched JOIN positioned USING (store_id) GROUP BY 1 ORDER BY 1 DESC""",
        "revenue_by_continent_and_season": f"""{base}
SELECT {degree} AS continent, {season} AS season, {totals}
FROM enriched JOIN positioned USING (store_id) GROUP BY 1, 2""",
        "store_positions": f"""{base}
SELECT s.store_id, s.coordinates, p.latitude, p.longitude FROM stores s JOIN positioned p USING (store_id)""",
        "store_continents": f"""{base}
SELECT store_id, {degree} AS continent_degree, {exact} AS continent_exact FROM positioned""",
        "orphan_store_sales": f"""{base}
SELECT store_id, count(*) AS sales, sum(quantity) AS total_quantity, sum(revenue) AS total_revenue
FROM sales WHERE store_id NOT IN (SELECT store_id FROM stores) GROUP BY store_id""",
        "product_revenue_ranking": f"""{base}
SELECT product_id, sum(revenue) AS total_revenue, sum(quantity) AS total_sold, count(*) AS sales,
       CAST(rank() OVER (ORDER BY sum(revenue) DESC) AS INTEGER) AS revenue_rank
FROM sales GROUP BY product_id""",
        "daily_feed_reconciliation": f"""{base},
b AS (SELECT CAST(sale_ts AS DATE) AS date_only, count(*) AS n, sum(revenue) AS r
      FROM ({CLEAN_BATCH_SALES_SQL}) x GROUP BY 1),
s AS (SELECT CAST(sale_ts AS DATE) AS date_only, count(*) AS n, sum(revenue) AS r
      FROM ({CLEAN_STREAM_SALES_SQL}) y GROUP BY 1)
SELECT date_only, coalesce(b.n, 0) AS batch_sales, coalesce(b.r, 0) AS batch_revenue,
       coalesce(s.n, 0) AS stream_sales, coalesce(s.r, 0) AS stream_revenue,
       coalesce(b.r, 0) - coalesce(s.r, 0) AS revenue_gap
FROM b FULL JOIN s USING (date_only)""",
        "store_repair_rate": f"""{base},
feeds AS (SELECT 'batch' AS feed, * FROM ({CLEAN_BATCH_SALES_SQL}) b
          UNION ALL SELECT 'stream' AS feed, * FROM ({CLEAN_STREAM_SALES_SQL}) s)
SELECT store_id, feed, count(*) AS sales, count(*) FILTER (WHERE was_repaired) AS repaired_sales,
       CAST((count(*) FILTER (WHERE was_repaired) * 20000 + count(*)) // (2 * count(*)) / 10000 AS DECIMAL(5,4))
         AS repaired_share
FROM feeds GROUP BY store_id, feed""",
        "store_revenue_totals": f"""{base}
SELECT store_id, count(*) AS sales, sum(quantity) AS total_quantity, sum(revenue) AS total_revenue,
       CAST(rank() OVER (ORDER BY sum(revenue) DESC) AS INTEGER) AS revenue_rank
FROM enriched GROUP BY store_id""",
    }


REPORT_SQL = _report_sql()
