"""Weekly figures: each store against its week before, and what products will sell.

Weeks run from Monday to Sunday in UTC. Repaired sales are left out: filled dates all fall on one
day and would show as a peak.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.calendar import day_of
from tillwright.operators.relational import deal_out
from tillwright.plans.model import ENRICHED_SALES_SQL, curate, enriched_sales
from tillwright.session import materialize

#: Weeks that a forecast covers, and weeks whose sales tell products' shares apart.
AHEAD, YEAR = 4, 52


def monday_of(day: Column) -> Column:
    """The Monday of a date's week."""
    return F.date_sub(F.next_day(day, "Mon"), 7)


def week_over_week(sales: DataFrame) -> DataFrame:
    """``(store_id, week_start, revenue, previous_revenue, change)`` for every week in which a store
    sold, and for the week after it. ``previous_revenue`` is null in a store's first week; ``change`` is
    null without earlier revenue and in a week that is not over."""
    days = sales.select("store_id", "revenue", day_of("sale_ts").alias("day"))
    weekly = materialize(
        days.groupBy("store_id", monday_of(F.col("day")).alias("week_start")).agg(F.sum("revenue").alias("revenue"), F.max("day").alias("last_day")),
        "store-weeks",
    )
    last_day = weekly.agg(F.max("last_day")).scalar()
    nothing = F.lit(0).cast("decimal(28,2)")
    # Every week counts for itself and as the one before the next.
    both = weekly.select("store_id", "week_start", "revenue", nothing.alias("previous")).unionByName(
        weekly.select("store_id", F.date_add("week_start", 7).alias("week_start"), nothing.alias("revenue"), F.col("revenue").alias("previous"))
    )
    weeks = both.where(F.col("week_start") <= last_day).groupBy("store_id", "week_start").agg(F.sum("revenue").alias("revenue"), F.sum("previous").alias("previous"))
    first = F.min("week_start").over(Window.partitionBy("store_id"))
    compared = weeks.withColumn("previous_revenue", F.when(F.col("week_start") > first, F.col("previous")).cast("decimal(28,2)"))
    over = F.date_add("week_start", 6) <= last_day
    change = (F.col("revenue").cast("double") - F.col("previous_revenue").cast("double")) / F.col("previous_revenue").cast("double")
    return compared.select(
        "store_id", "week_start", F.col("revenue").cast("decimal(28,2)").alias("revenue"), "previous_revenue",
        F.when(over & (F.col("previous_revenue") > 0), change).alias("change"),
    )


def store_week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return week_over_week(enriched_sales(spark, tables_dir).where("not was_repaired"))


def demand_forecast(sales: DataFrame) -> DataFrame:
    """``(product_id, week_start, units, forecast_units)``: each product's next four weeks, and the
    last four full ones as a test, forecast from what was sold before them.

    The season is learned from all products together, as one product sells too little to show it: a
    week is expected to sell what it sold a year before, times how the last eight weeks compare with
    theirs. A product gets its share of the past year's units. Without a year of sales, the mean of
    the last eight weeks stands in for the season.
    """
    days = sales.where("product_id is not null").select("product_id", "quantity", day_of("sale_ts").alias("day"))
    days = days.withColumn("week_start", monday_of(F.col("day")))
    totals = materialize(
        days.groupBy("week_start").agg(F.sum("quantity").cast("bigint").alias("units"), F.max("day").alias("last_day"), F.count("*").alias("n")),
        "week-totals",
    )
    # The latest week that is over, and the eight weeks asked for; each rests on sales up to its origin.
    last = F.date_sub(monday_of(F.date_add(totals.agg(F.max("last_day")).scalar(), 1)), 7)
    weeks = F.array(*[
        F.struct(F.date_add(last, 7 * k).alias("week_start"), F.date_sub(last, 0 if k > 0 else 7 * AHEAD).alias("origin"))
        for k in range(1 - AHEAD, AHEAD + 1)
    ])
    asked = sales.sparkSession.range(1).select(F.inline(weeks))

    def within(first: int, to: int) -> Column:
        """Weeks counted back from the origin."""
        return F.col("t.week_start").between(F.date_sub("a.origin", 7 * to), F.date_sub("a.origin", 7 * first))

    def units(when: Column) -> Column:
        return F.sum(F.when(when, F.col("t.units")).otherwise(0)).cast("double")

    # A few rows for each week of the calendar.
    season = asked.alias("a").join(totals.alias("t"), F.col("t.week_start") <= F.col("a.origin")).groupBy("a.week_start", "a.origin").agg(
        units(F.col("t.week_start") == F.date_sub("a.week_start", 7 * YEAR)).alias("year_before"),
        units(within(0, 7)).alias("recent"),
        units(within(YEAR, YEAR + 7)).alias("recent_before"),
        units(within(0, YEAR - 1)).alias("all_units"),
    )
    known = (F.col("year_before") > 0) & (F.col("recent_before") > 0)
    expected = F.when(known, F.col("year_before") * F.col("recent") / F.col("recent_before")).otherwise(F.col("recent") / 8)
    season = season.select("week_start", (expected / F.when(F.col("all_units") > 0, F.col("all_units"))).alias("factor"))

    def sold(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col("quantity"))), F.lit(0)).cast("bigint")

    def past_year(origin: Column) -> Column:
        return sold(F.col("week_start").between(F.date_sub(origin, 7 * (YEAR - 1)), origin))

    # Each product's sales meet in one task, which sums all it takes; the eight rows are made from these sums.
    tested = [F.date_sub(last, 7 * k) for k in reversed(range(AHEAD))]
    products = deal_out(days.drop("day"), totals.agg(F.sum("n")).first()[0] or 0, "product_id").groupBy("product_id").agg(
        past_year(F.date_sub(last, 7 * AHEAD)).alias("tested"),
        past_year(last).alias("known"),
        *[sold(F.col("week_start") == week).alias(f"units{k}") for k, week in enumerate(tested)],
    )
    asked_for = [F.struct(week.alias("week_start"), F.col(f"units{k}").alias("units"), F.col("tested").alias("base")) for k, week in enumerate(tested)]
    asked_for += [
        F.struct(F.date_add(last, 7 * k).alias("week_start"), F.lit(None).cast("bigint").alias("units"), F.col("known").alias("base"))
        for k in range(1, AHEAD + 1)
    ]
    rows = products.select("product_id", F.inline(F.array(*asked_for)))
    forecast = F.greatest(F.coalesce(F.col("base") * F.col("factor"), F.lit(0.0)), F.lit(0.0))
    return rows.join(F.broadcast(season), "week_start", "left").select("product_id", "week_start", "units", forecast.alias("forecast_units"))


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand_forecast(curate(spark, tables_dir).sales.where("not was_repaired"))


# DuckDB SQL stating the same rules for the comparison of weeks.
STORE_WEEK_OVER_WEEK_SQL = f"""
WITH days AS MATERIALIZED (SELECT store_id, revenue, CAST(sale_ts AS DATE) AS day FROM ({ENRICHED_SALES_SQL}) e WHERE NOT was_repaired),
weekly AS (SELECT store_id, CAST(date_trunc('week', day) AS DATE) AS week_start, sum(revenue) AS revenue FROM days GROUP BY ALL),
latest AS (SELECT max(day) AS day FROM days),
weeks AS (SELECT store_id, week_start FROM weekly UNION SELECT store_id, week_start + 7 FROM weekly, latest WHERE week_start + 7 <= day),
compared AS (
  SELECT w.store_id, w.week_start, coalesce(c.revenue, 0) AS revenue,
         CASE WHEN w.week_start > min(w.week_start) OVER (PARTITION BY w.store_id) THEN coalesce(p.revenue, 0) END AS previous
  FROM weeks w LEFT JOIN weekly c ON c.store_id = w.store_id AND c.week_start = w.week_start
  LEFT JOIN weekly p ON p.store_id = w.store_id AND p.week_start = w.week_start - 7)
SELECT store_id, week_start, CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST(previous AS DECIMAL(28,2)) AS previous_revenue,
  CASE WHEN previous > 0 AND week_start + 6 <= day THEN (CAST(revenue AS DOUBLE) - CAST(previous AS DOUBLE)) / CAST(previous AS DOUBLE) END AS change
FROM compared, latest
"""
