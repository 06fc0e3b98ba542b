"""Days whose revenue is far from what was usual in the four weeks before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numbers import money_sum

DAYS_BEFORE = 28
SPREAD_FACTOR = 1.4826  # makes the median difference comparable to a standard deviation


def _median(values: Column) -> Column:
    """Median of an array of DAYS_BEFORE numbers: the mean of the two middle ones."""
    ordered = F.array_sort(values)
    return (ordered[DAYS_BEFORE // 2 - 1] + ordered[DAYS_BEFORE // 2]) / F.lit(2.0)


def unusual_revenue_days(orders: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Every day with 28 days before it, and whether its revenue differs from their median by more than ``threshold`` spreads.

    The spread is 1.4826 times the median difference from that median, so single odd days hardly move it. Days without
    orders have a revenue of 0. A day doesn't count for itself. Orders are reduced to one row per day before the window.
    """
    daily = (orders.filter(F.col("order_date").isNotNull()).groupBy(F.col("order_date").alias("day"))
             .agg(money_sum(F.col("total_amount")).alias("revenue")))
    calendar = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter(F.col("first").isNotNull())
    days = calendar.select(F.explode(F.sequence("first", "last")).alias("day"))
    filled = days.join(daily, "day", "left").select("day", F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"))
    before = Window.orderBy("day").rowsBetween(-DAYS_BEFORE, -1)  # one row per calendar day
    usual = (filled.withColumn("before", F.collect_list("revenue").over(before)).filter(F.size("before") == DAYS_BEFORE)
             .withColumn("usual_revenue", _median(F.col("before"))))
    spread = _median(F.transform("before", lambda revenue: F.abs(revenue - F.col("usual_revenue")))) * F.lit(SPREAD_FACTOR)
    return usual.select("day", "revenue", "usual_revenue", spread.alias("spread")).withColumn(
        "unusual", F.abs(F.col("revenue") - F.col("usual_revenue")) > F.lit(float(threshold)) * F.col("spread"))


# Reference statement in DuckDB SQL, continuing cleaning.CLEANED_TABLES_SQL.
UNUSUAL_REVENUE_DAYS_SQL = """
, daily AS (SELECT order_date AS day, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue FROM cleaned_orders
            WHERE order_date IS NOT NULL GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily),
filled AS (SELECT day, coalesce(revenue, 0) AS revenue FROM days LEFT JOIN daily USING (day)),
usual AS (
  SELECT a.day, any_value(a.revenue) AS revenue, median(b.revenue) AS usual_revenue, 1.4826 * mad(b.revenue) AS spread
  FROM filled a JOIN filled b ON b.day BETWEEN a.day - 28 AND a.day - 1 GROUP BY a.day HAVING count(*) = 28)
SELECT *, abs(revenue - usual_revenue) > 3 * spread AS unusual FROM usual
"""
