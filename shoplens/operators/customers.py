"""Customer-level analytics: RFM metrics and scores, spend rank, profiles and segment breakdowns.

All work starts by reducing the orders to one row per customer (partial aggregation absorbs the
hot wholesale customer). Global ranks use :func:`shoplens.operators.ranking.global_rank`, never an
unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import month_label
from shoplens.functions.numbers import money_sum
from shoplens.operators.ranking import add_scores, global_rank, quantile_cut_score
from shoplens.operators.sales import order_count
from shoplens.session import cut_lineage

SEGMENT_THRESHOLDS = [(10, "Champions"), (8, "Loyal Customers"), (6, "Potential Loyalists"), (4, "At Risk")]
SEGMENT_OTHERWISE = "Lost"


def segment_of(rfm_score: F.Column) -> F.Column:
    """Segment name from the summed score: >=10 Champions, >=8 Loyal Customers, >=6 Potential Loyalists, >=4 At Risk, else Lost."""
    expr = None
    for threshold, label in SEGMENT_THRESHOLDS:
        cond = rfm_score >= threshold
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(SEGMENT_OTHERWISE))


def with_snapshot_date(per_customer: DataFrame, date_col: str = "last_order") -> DataFrame:
    """Add ``snapshot``: the day after the latest ``date_col`` (a one-row aggregate, broadcast)."""
    snapshot = per_customer.agg(F.date_add(F.max(date_col), 1).alias("snapshot"))
    return per_customer.crossJoin(F.broadcast(snapshot))


def rfm_metrics(orders: DataFrame, unique_orders: bool = False) -> DataFrame:
    """Recency (days from last order to the day after the data's last order), frequency, monetary.

    Undated orders are left out entirely. An order of several rows counts once; pass ``unique_orders`` if there are none.
    """
    per_cust = (orders.filter(F.col("order_date").isNotNull())
                .groupBy("customer_id")
                .agg(F.max("order_date").alias("last_order"), order_count(unique_orders).alias("frequency"),
                     money_sum(F.col("total_amount")).alias("monetary")))
    # The snapshot date and the metrics both read these rows; kept, they are computed from the orders once.
    return (with_snapshot_date(cut_lineage(per_cust))
            .select("customer_id",
                    F.datediff(F.col("snapshot"), F.col("last_order")).cast("int").alias("recency"),
                    F.col("frequency").cast("bigint").alias("frequency"),
                    F.col("monetary").cast("double").alias("monetary")))


def rfm_analysis(orders: DataFrame, unique_orders: bool = False) -> DataFrame:
    """RFM metrics, quartile-cut scores 1-4, their sum and the segment name.

    Recency ranks descending, frequency and monetary ascending; ties by customer_id.
    """
    keys = {"r_score": -F.col("recency"), "f_score": F.col("frequency"), "m_score": F.col("monetary")}
    scored = add_scores(rfm_metrics(orders, unique_orders), keys, "customer_id", quantile_cut_score)
    total = (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    return scored.withColumn("rfm_score", total).withColumn("segment", segment_of(total))


def rfm_segment_counts(rfm: DataFrame) -> DataFrame:
    """Customers per segment, most customers first, ties by segment."""
    return (rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.desc("customers"), F.asc("segment")))


def customer_spend_rank(orders: DataFrame) -> DataFrame:
    """Total spend per ordering customer and its unique global rank (spend descending, ties by id)."""
    spend = orders.groupBy("customer_id").agg(money_sum(F.col("total_amount")).alias("spend"))
    ranked = global_rank(spend, [F.desc("spend"), F.asc("customer_id")], "spend_rank")
    return ranked.select("customer_id", F.col("spend").cast("double").alias("spend"), "spend_rank")


def customer_summary(customers: DataFrame, orders: DataFrame, rfm: DataFrame) -> DataFrame:
    """One profile row per cleaned customer: orders, spend, first/last order, cohort month, segment."""
    per_cust = orders.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"), money_sum(F.col("total_amount")).alias("spend"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    return (customers
            .join(per_cust, "customer_id", "left")
            .join(rfm.select("customer_id", "segment"), "customer_id", "left")
            .select("customer_id", "name", "region", "join_date",
                    F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce(F.col("spend").cast("double"), F.lit(0.0)).alias("spend"),
                    "first_order_date", "last_order_date",
                    month_label(F.col("first_order_date")).alias("cohort_month"),
                    "segment"))


def segment_by_region(rfm: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers per (segment, region)."""
    return (rfm.select("customer_id", "segment")
            .join(customers.select("customer_id", "region"), "customer_id")
            .groupBy("segment", "region").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy("segment", "region"))


def churn_flags(rfm: DataFrame, customers: DataFrame, n_days: int = 90) -> DataFrame:
    """One row per ordering customer: region, segment and whether it churned.

    A customer has churned if the data's last order lies more than ``n_days`` days after its own last order
    (recency counts from the day after the data's last order).
    """
    return (rfm.select("customer_id", "segment", (F.col("recency") - 1 > n_days).alias("churned"))
            .join(customers.select("customer_id", "region"), "customer_id")
            .select("customer_id", "region", "segment", "churned"))


def churn_counts(flags: DataFrame) -> DataFrame:
    """Customers and churned customers per region and segment."""
    return (flags.groupBy("region", "segment")
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if("churned").alias("churned_customers"))
            .orderBy("region", "segment"))


# Reference statements in DuckDB SQL; each continues cleaning.CLEANED_TABLES_SQL.
RFM_METRICS_SQL = """
, rfm_metrics AS (
  SELECT customer_id,
         CAST(datediff('day', max(order_date), (SELECT max(order_date) FROM cleaned_orders) + 1) AS INT) AS recency,
         CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
         CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS monetary,
         sum(CAST(total_amount AS DECIMAL(18,2))) AS monetary_exact
  FROM cleaned_orders WHERE order_date IS NOT NULL GROUP BY customer_id
),
rfm_ranked AS (
  SELECT *, count(*) OVER () AS n,
         row_number() OVER (ORDER BY recency DESC, customer_id) AS rr,
         row_number() OVER (ORDER BY frequency, customer_id) AS fr,
         row_number() OVER (ORDER BY monetary_exact, customer_id) AS mr
  FROM rfm_metrics
),
rfm_scored AS (
  SELECT customer_id, recency, frequency, monetary,
         CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (4 * (rr - 1) + n - 2) // (n - 1)) END AS INT) AS r_score,
         CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (4 * (fr - 1) + n - 2) // (n - 1)) END AS INT) AS f_score,
         CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (4 * (mr - 1) + n - 2) // (n - 1)) END AS INT) AS m_score
  FROM rfm_ranked
),
rfm_analysis AS (
  SELECT *, CAST(r_score + f_score + m_score AS INT) AS rfm_score,
         CASE WHEN r_score + f_score + m_score >= 10 THEN 'Champions'
              WHEN r_score + f_score + m_score >= 8 THEN 'Loyal Customers'
              WHEN r_score + f_score + m_score >= 6 THEN 'Potential Loyalists'
              WHEN r_score + f_score + m_score >= 4 THEN 'At Risk' ELSE 'Lost' END AS segment
  FROM rfm_scored
)
"""
RFM_METRICS_QUERY_SQL = RFM_METRICS_SQL + "SELECT customer_id, recency, frequency, monetary FROM rfm_metrics"
RFM_ANALYSIS_SQL = RFM_METRICS_SQL + "SELECT * FROM rfm_analysis"
RFM_SEGMENT_COUNTS_SQL = RFM_METRICS_SQL + (
    "SELECT segment, CAST(count(*) AS BIGINT) AS customers FROM rfm_analysis GROUP BY 1 ORDER BY 2 DESC, 1")
SEGMENT_BY_REGION_SQL = RFM_METRICS_SQL + """
SELECT r.segment, c.region, CAST(count(*) AS BIGINT) AS customers
FROM rfm_analysis r JOIN clean_customers c USING (customer_id) GROUP BY 1, 2 ORDER BY 1, 2
"""
CUSTOMER_SPEND_RANK_SQL = """
SELECT customer_id, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS spend,
       CAST(row_number() OVER (ORDER BY sum(CAST(total_amount AS DECIMAL(18,2))) DESC, customer_id) AS BIGINT) AS spend_rank
FROM cleaned_orders GROUP BY customer_id
"""
CUSTOMER_SUMMARY_SQL = RFM_METRICS_SQL + """
SELECT c.customer_id, c.name, c.region, c.join_date,
       CAST(coalesce(a.orders, 0) AS BIGINT) AS orders, coalesce(a.spend, 0.0) AS spend,
       a.first_order_date, a.last_order_date, strftime(a.first_order_date, '%Y-%m') AS cohort_month, r.segment
FROM clean_customers c
LEFT JOIN (SELECT customer_id, count(DISTINCT order_id) AS orders,
                  CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS spend,
                  min(order_date) AS first_order_date, max(order_date) AS last_order_date
           FROM cleaned_orders GROUP BY 1) a USING (customer_id)
LEFT JOIN rfm_analysis r USING (customer_id)
"""
CUSTOMER_CHURN_FLAGS_SQL = RFM_METRICS_SQL + """
SELECT c.region, r.segment, count(*) AS customers, count(*) FILTER (WHERE r.recency > 91) AS churned_customers
FROM rfm_analysis r JOIN clean_customers c USING (customer_id) GROUP BY 1, 2
"""
