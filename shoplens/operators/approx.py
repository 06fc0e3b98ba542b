"""Approximate variants for very large order histories and customer bases.

* monthly distinct counts use HyperLogLog sketches, merged map-side, so a
  hot customer costs one register update per task rather than a shuffle of its rows;
* RFM scores use rank boundaries from quantile sketches over all customers, which replace the three
  global sorts of the exact scores by one sort of the ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import index_label, month_label
from shoplens.operators.cohorts import customer_months
from shoplens.operators.customers import rfm_metrics, segment_of
from shoplens.operators.ranking import global_rank

SKETCH_LOG_SIZE = 14  # sketches of 2^14 registers: small counts are exact, large ones within about 1%


def approx_monthly_active_customers(orders: DataFrame) -> DataFrame:
    """Estimated distinct ordering customers per month of dated orders (exact set of months)."""
    return (orders.filter(F.col("order_date").isNotNull())
            .groupBy(month_label(F.col("order_date")).alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_LOG_SIZE)).alias("active_customers"))
            .orderBy("month"))


def approx_cohort_counts(orders: DataFrame) -> DataFrame:
    """Distinct active customers per (cohort month, month offset).

    Cohorts come from the (customer, month) reduction, whose rows each customer holds at most one
    per month, so a count of rows is exact and cheaper than a sketch.
    """
    cells = customer_months(orders).select(
        "customer_id", index_label(F.col("cohort_idx")).alias("cohort_month"),
        (F.col("month_idx") - F.col("cohort_idx")).cast("int").alias("cohort_index"))
    return (cells.groupBy("cohort_month", "cohort_index")
            .agg(F.count("customer_id").alias("customers"))
            .orderBy("cohort_month", "cohort_index"))


def approx_rfm_scores(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """RFM quartile-cut scores from approximate rank boundaries over all customers.

    The exact score of rank r among n changes at three ranks. For each metric, quantile sketches find the
    metric's value at those ranks. Many customers can share such a value, and ranks follow customer_id
    among them, so a second sketch finds the place within the tie. The sketches are merged on the map side and
    have a rank error of about n / ``accuracy``; every customer is then scored by comparisons alone.
    """
    metrics = rfm_metrics(orders, unique_orders=True)
    placed = global_rank(metrics, [F.asc("customer_id")], "place")
    n = placed.count()
    changes = [(k * (n - 1) - n + 5) // 4 + 1 for k in (2, 3, 4)] if n > 1 else []
    keys = {"r_score": -F.col("recency"), "f_score": F.col("frequency"), "m_score": F.col("monetary").cast("decimal(38,2)")}
    scores = {name: F.lit(1) for name in keys}
    if changes:
        values = placed.agg(*[F.percentile_approx(key, [(r - 0.5) / n for r in changes], accuracy).alias(name)
                              for name, key in keys.items()]).first()
        cuts = [(name, keys[name], F.lit(value), r) for name in keys for value, r in zip(values[name], changes)]
        sizes = placed.agg(*[F.count_if(key < value).alias(f"below{i}") for i, (_, key, value, _) in enumerate(cuts)],
                           *[F.count_if(key == value).alias(f"tied{i}") for i, (_, key, value, _) in enumerate(cuts)]).first()
        shares = [(r - 0.5 - sizes[f"below{i}"]) / sizes[f"tied{i}"] for i, (*_, r) in enumerate(cuts)]
        places = placed.agg(*[F.percentile_approx(F.when(key == value, F.col("place")), min(max(share, 0.0), 1.0), accuracy)
                              for (_, key, value, _), share in zip(cuts, shares)]).first()
        for (name, key, value, _), place in zip(cuts, places):
            beyond = (key > value) | ((key == value) & (F.col("place") >= place))
            scores[name] = scores[name] + F.when(beyond, 1).otherwise(0)
    result = placed.select("customer_id", *[score.cast("int").alias(name) for name, score in scores.items()])
    total = (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    return result.withColumn("rfm_score", total).withColumn("segment", segment_of(total))
