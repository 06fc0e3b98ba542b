"""Monthly, quarterly and yearly sales, kept up to date from newly merged orders only.

Each committed run of ``daily_merge`` adds one small part to the stored reports: revenue, orders and a sketch of the
customers per month of its own orders. Parts are added up when the reports are read, so late orders reach their old
months, and no run rereads the order history. A part is named after its run and written over as a whole, so a rerun
or restart neither counts an order twice nor loses one. Customers are counted by HyperLogLog sketches, which can be
merged: someone active in several months counts once in their quarter and year, within about 1% (standard error).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import month_label
from shoplens.functions.numbers import money_sum
from shoplens.streaming.daily_merge import committed_runs, merged_orders, path_exists

SKETCH_BITS = 14  # 2^14 registers: a standard error of 0.8%


def month_parts(orders: DataFrame) -> DataFrame:
    """Revenue, orders and customer sketch per month of new orders; undated ones are left out."""
    return (orders.filter(F.col("order_date").isNotNull()).groupBy(month_label(F.col("order_date")).alias("month"))
            .agg(money_sum(F.col("total_amount")).alias("revenue"), F.count("order_id").alias("orders"),
                 F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers")))


def refresh(spark: SparkSession, table_dir: str, reports_dir: str) -> list[int]:
    """Add the runs committed since the last refresh to the reports; returns their numbers."""
    done = set()
    if path_exists(spark, reports_dir):
        done = {r[0] for r in spark.read.parquet(reports_dir).select("run").distinct().collect()}
    new = [run for run in committed_runs(spark, table_dir) if run not in done]
    for run in new:
        part = month_parts(merged_orders(spark, table_dir, run, run))
        part.coalesce(1).write.mode("overwrite").parquet(f"{reports_dir}/run={run}")  # one row per month
    return new


def period_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Revenue, orders and estimated active customers per month, quarter and year."""
    year, quarter = F.substring("month", 1, 4), F.ceil(F.substring("month", 6, 2).cast("int") / 3)
    periods = F.array("month", F.concat(year, F.lit("-Q"), quarter.cast("string")), year)
    return (spark.read.parquet(reports_dir).withColumn("period", F.explode(periods)).groupBy("period")
            .agg(F.sum("revenue").cast("double").alias("revenue"), F.sum("orders").alias("orders"),
                 F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers")))
