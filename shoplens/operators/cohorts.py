"""First-order cohorts: tagging, distinct active customers, retention and revenue per offset.

A customer's cohort is the month of its earliest dated order. The counting jobs reduce the
orders to one row per (customer, month) first; each customer then has at most one row per
month, so finding its first month by a window over the customer is cheap even for the hot
wholesale customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import index_label, month_index, month_label
from shoplens.functions.numbers import money_sum, round_half_even
from shoplens.operators.joins import lookup_join


def customer_months(orders: DataFrame) -> DataFrame:
    """One row per (customer, active month index) with the month's orders and revenue, plus the cohort index."""
    months = (orders.filter(F.col("order_date").isNotNull())
              .groupBy("customer_id", month_index(F.col("order_date")).alias("month_idx"))
              .agg(F.count("order_id").alias("orders"), money_sum(F.col("total_amount")).alias("revenue")))
    first = F.min("month_idx").over(Window.partitionBy("customer_id"))
    return months.withColumn("cohort_idx", first)


def assign_cohorts(orders: DataFrame, hot_customers: DataFrame | None = None) -> DataFrame:
    """Each dated order with its month, its customer's cohort month and the calendar months between.

    ``hot_customers`` may pass hot ids counted elsewhere (e.g. on raw orders).
    """
    dated = orders.filter(F.col("order_date").isNotNull())
    cohort = dated.groupBy("customer_id").agg(F.min(month_index(F.col("order_date"))).alias("cohort_idx"))
    tagged = lookup_join(dated, cohort, "customer_id", spread=["order_id"], hot=hot_customers)
    order_idx = month_index(F.col("order_date"))
    return tagged.select(
        "order_id", "customer_id",
        month_label(F.col("order_date")).alias("order_month"),
        index_label(F.col("cohort_idx")).alias("cohort_month"),
        (order_idx - F.col("cohort_idx")).cast("int").alias("cohort_index"))


def _cohort_cells(orders: DataFrame) -> DataFrame:
    months = customer_months(orders)
    return months.select(
        "customer_id", "orders", "revenue",
        index_label(F.col("cohort_idx")).alias("cohort_month"),
        (F.col("month_idx") - F.col("cohort_idx")).cast("int").alias("cohort_index"))


def cohort_counts(orders: DataFrame) -> DataFrame:
    """Distinct active customers per (cohort month, month offset)."""
    return (_cohort_cells(orders).groupBy("cohort_month", "cohort_index")
            .agg(F.count(F.lit(1)).alias("customers"))
            .orderBy("cohort_month", "cohort_index"))


def cohort_retention(counts: DataFrame) -> DataFrame:
    """Share of each cohort active at each offset (3 places, half to even), long form."""
    size = F.max(F.when(F.col("cohort_index") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return (counts.select("cohort_month", "cohort_index",
                          round_half_even(F.col("customers") / size, 3).alias("retention"))
            .orderBy("cohort_month", "cohort_index"))


def retention_matrix(retention: DataFrame, offsets: list[int] | None = None) -> DataFrame:
    """Pivot the long retention table: one row per cohort, one column per offset (absent cells null).

    Pass ``offsets`` to keep the plan lazy; otherwise the reached offsets are collected (at most
    one per month of history).
    """
    if offsets is None:
        offsets = sorted(r[0] for r in retention.select("cohort_index").distinct().collect())
    return (retention.groupBy("cohort_month").pivot("cohort_index", offsets).agg(F.max("retention"))
            .orderBy("cohort_month"))


def cohort_revenue(orders: DataFrame) -> DataFrame:
    """Customers, orders and revenue per (cohort month, month offset)."""
    return (_cohort_cells(orders).groupBy("cohort_month", "cohort_index")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"),
                 F.sum("revenue").alias("revenue"))
            .select("cohort_month", "cohort_index", "customers", F.col("orders").cast("bigint").alias("orders"),
                    F.col("revenue").cast("double").alias("revenue"))
            .orderBy("cohort_month", "cohort_index"))


def new_returning_customers(orders: DataFrame) -> DataFrame:
    """Per month: active customers, those in their first month (new) and the rest (returning)."""
    months = customer_months(orders)
    agg = months.groupBy("month_idx").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("month_idx") == F.col("cohort_idx")).alias("new_customers"))
    return (agg.select(index_label(F.col("month_idx")).alias("month"),
                       F.col("active_customers").cast("bigint").alias("active_customers"),
                       F.col("new_customers").cast("bigint").alias("new_customers"),
                       (F.col("active_customers") - F.col("new_customers")).cast("bigint").alias("returning_customers"))
            .orderBy("month"))


def repeat_purchase_interval(orders: DataFrame) -> DataFrame:
    """Per cohort month: customers, intervals between a customer's consecutive orders, and their exact median in days.

    Orders are first counted per customer and day. A day with n orders holds n - 1 intervals of 0 days,
    and each later day one more since the day before it, so even the largest customer has at most one row
    per day of history. The median is taken over interval lengths weighted by their counts.
    """
    days = (orders.filter(F.col("order_date").isNotNull()).groupBy("customer_id", "order_date")
            .agg(F.count(F.lit(1)).alias("n")))
    history = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.select(
        "n", month_label(F.min("order_date").over(Window.partitionBy("customer_id"))).alias("cohort_month"),
        F.datediff("order_date", F.lag("order_date").over(history)).alias("gap"))
    lengths = F.array(F.struct(F.lit(0).alias("days"), (F.col("n") - 1).alias("times")),
                      F.struct(F.col("gap").alias("days"), F.lit(1).cast("bigint").alias("times")))
    rows = gaps.select("cohort_month", F.col("gap").isNull().alias("is_first_day"), F.posexplode(lengths).alias("part", "interval"))
    intervals = (rows.select("cohort_month", "interval.*", (F.col("is_first_day") & (F.col("part") == 0)).alias("is_new"))
                 .groupBy("cohort_month", "days")
                 .agg(F.sum(F.when(F.col("days").isNotNull(), F.col("times"))).alias("times"),
                      F.count_if("is_new").alias("customers")))
    counted = F.coalesce(F.col("times"), F.lit(0))
    return (intervals.groupBy("cohort_month")
            .agg(F.sum("customers").alias("customers"), F.sum(counted).alias("intervals"),
                 F.percentile(F.when(counted > 0, F.col("days")), F.lit(0.5), counted).alias("median_days"))
            .orderBy("cohort_month"))


# Reference statements in DuckDB SQL; each continues cleaning.CLEANED_TABLES_SQL.
ASSIGN_COHORTS_SQL = """
, dated AS (
  SELECT *, year(order_date) * 12 + month(order_date) - 1 AS m,
         min(year(order_date) * 12 + month(order_date) - 1) OVER (PARTITION BY customer_id) AS c
  FROM cleaned_orders WHERE order_date IS NOT NULL
),
cohort_rows AS (
  SELECT order_id, customer_id, strftime(order_date, '%Y-%m') AS order_month,
         printf('%04d-%02d', c // 12, c % 12 + 1) AS cohort_month, CAST(m - c AS INT) AS cohort_index, total_amount
  FROM dated
)
"""
ASSIGN_COHORTS_QUERY_SQL = ASSIGN_COHORTS_SQL + (
    "SELECT order_id, customer_id, order_month, cohort_month, cohort_index FROM cohort_rows")
COHORT_COUNTS_SQL = ASSIGN_COHORTS_SQL + """
SELECT cohort_month, cohort_index, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM cohort_rows GROUP BY 1, 2 ORDER BY 1, 2
"""
COHORT_RETENTION_SQL = ASSIGN_COHORTS_SQL + """
, counts AS (SELECT cohort_month, cohort_index, count(DISTINCT customer_id) AS customers FROM cohort_rows GROUP BY 1, 2)
SELECT a.cohort_month, a.cohort_index, round_even(a.customers / b.customers * 1000, 0) / 1000 AS retention
FROM counts a JOIN counts b ON a.cohort_month = b.cohort_month AND b.cohort_index = 0 ORDER BY 1, 2
"""
COHORT_REVENUE_SQL = ASSIGN_COHORTS_SQL + """
SELECT cohort_month, cohort_index, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM cohort_rows GROUP BY 1, 2 ORDER BY 1, 2
"""
NEW_RETURNING_CUSTOMERS_SQL = ASSIGN_COHORTS_SQL + """
SELECT order_month AS month, CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
       CAST(count(DISTINCT customer_id) FILTER (WHERE cohort_index = 0) AS BIGINT) AS new_customers,
       CAST(count(DISTINCT customer_id) - count(DISTINCT customer_id) FILTER (WHERE cohort_index = 0) AS BIGINT) AS returning_customers
FROM cohort_rows GROUP BY 1 ORDER BY 1
"""
REPEAT_PURCHASE_INTERVAL_SQL = """
, gaps AS (
  SELECT customer_id, strftime(min(order_date) OVER (PARTITION BY customer_id), '%Y-%m') AS cohort_month,
         datediff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap
  FROM cleaned_orders WHERE order_date IS NOT NULL)
SELECT cohort_month, count(DISTINCT customer_id) AS customers, count(gap) AS intervals, CAST(median(gap) AS DOUBLE) AS median_days
FROM gaps GROUP BY 1
"""
