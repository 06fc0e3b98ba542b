"""Shared rules for orders that arrive over time.

Only the first arrival of an order_id counts (ascending ``ingested_at``, ties by ``row_ord``);
that row is then checked by the quantity and amount rules and the orphan rule and typed like
the batch cleaning. Later copies are ignored however late, even when the first one was rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import month_label
from shoplens.functions.numbers import money_sum
from shoplens.operators.cleaning import has_quantity_and_amount, typed_orders
from shoplens.operators.joins import unknown_keys


def first_arrivals(rows: DataFrame) -> DataFrame:
    """The first-arriving row of each order_id among ``rows`` (row_ord must be unique).

    An id has few copies, so whole rows are shuffled once, by their id.
    """
    first = F.min(F.struct("ingested_at", "row_ord")).over(Window.partitionBy("order_id"))
    return rows.withColumn("_first", first).filter(F.col("_first.row_ord") == F.col("row_ord")).drop("_first")


def accept(first_rows: DataFrame, customers: DataFrame, products: DataFrame,
           keep: list[str] | None = None, arrived: DataFrame | None = None) -> DataFrame:
    """Typed orders among first arrivals that pass the quantity, amount and orphan rules.

    Unknown ids are looked for in ``arrived``, the rows that the first arrivals come from, if it is given.
    """
    kept = first_rows.filter(has_quantity_and_amount())
    for lookup, key in ((customers, "customer_id"), (products, "product_id")):
        unknown = unknown_keys(first_rows if arrived is None else arrived, lookup, key)
        kept = kept.filter(F.col(key).isNotNull()).join(unknown, key, "left_anti")
    return typed_orders(kept, keep or [])


def utc_date(col: F.Column) -> F.Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(col, F.current_timezone()))


def month_close_restatement(accepted: DataFrame) -> DataFrame:
    """Each month's revenue as known when it closed, its final revenue, and the orders that came later.

    ``accepted`` carries ``ingested_at``. A month closes at 00:00 UTC on the first day of the next month.
    """
    dated = accepted.filter(F.col("order_date").isNotNull())
    late = utc_date(F.col("ingested_at")) > F.last_day("order_date")
    months = dated.groupBy(month_label(F.col("order_date")).alias("month")).agg(
        money_sum(F.when(~late, F.col("total_amount"))).alias("closing"), money_sum(F.col("total_amount")).alias("final"),
        F.count_if(late).alias("late_orders"))
    return months.select("month", F.coalesce(F.col("closing").cast("double"), F.lit(0.0)).alias("closing_revenue"),
                         F.col("final").cast("double").alias("final_revenue"), "late_orders").orderBy("month")


def monthly_totals(accepted: DataFrame) -> DataFrame:
    """Revenue and orders per month of accepted orders, ascending, the null month last."""
    return (accepted.groupBy(month_label(F.col("order_date")).alias("month"))
            .agg(money_sum(F.col("total_amount")).cast("double").alias("revenue"), F.count("order_id").alias("orders"))
            .orderBy(F.asc_nulls_last("month")))


def customer_totals(accepted: DataFrame) -> DataFrame:
    """Orders, spend and first and last order date per customer of accepted orders."""
    return accepted.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"), money_sum(F.col("total_amount")).cast("double").alias("spend"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))


# Reference statement in DuckDB SQL, continuing cleaning.CLEANED_TABLES_SQL: the accepted orders
# of the whole stream (first arrival per order_id, then the rules and the orphan check).
FIRST_ARRIVAL_ORDERS_SQL = """
, first_arrival AS (
  SELECT * FROM raw_orders
  WHERE row_ord IN (SELECT arg_min(row_ord, (ingested_at, row_ord)) FROM raw_orders GROUP BY order_id)
),
stream_orders AS (
  SELECT order_id, customer_id, CAST(substring(order_date, 1, 10) AS DATE) AS order_date, product_id,
         quantity, round_even(total_amount * 100, 0) / 100 AS total_amount
  FROM first_arrival f
  WHERE quantity > 0 AND total_amount IS NOT NULL
    AND EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = f.customer_id)
    AND EXISTS (SELECT 1 FROM clean_products p WHERE p.product_id = f.product_id)
)
"""
STREAM_CLEAN_ORDERS_SQL = FIRST_ARRIVAL_ORDERS_SQL + "SELECT * FROM stream_orders"
STREAM_MONTHLY_REVENUE_SQL = FIRST_ARRIVAL_ORDERS_SQL + """
SELECT strftime(order_date, '%Y-%m') AS month, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM stream_orders GROUP BY 1 ORDER BY 1 NULLS LAST
"""
STREAM_CUSTOMER_TOTALS_SQL = FIRST_ARRIVAL_ORDERS_SQL + """
SELECT customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS spend,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM stream_orders GROUP BY 1
"""
MONTH_CLOSE_RESTATEMENT_SQL = FIRST_ARRIVAL_ORDERS_SQL + """
, timed AS (
  SELECT strftime(s.order_date, '%Y-%m') AS month, CAST(s.total_amount AS DECIMAL(18,2)) AS amount,
         f.ingested_at AT TIME ZONE 'UTC' >= date_trunc('month', s.order_date) + INTERVAL 1 MONTH AS late
  FROM stream_orders s JOIN first_arrival f USING (order_id) WHERE s.order_date IS NOT NULL)
SELECT month, CAST(coalesce(sum(amount) FILTER (WHERE NOT late), 0) AS DOUBLE) AS closing_revenue,
       CAST(sum(amount) AS DOUBLE) AS final_revenue, count(*) FILTER (WHERE late) AS late_orders
FROM timed GROUP BY 1
"""
