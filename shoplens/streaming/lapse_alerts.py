"""Alerts for customers who have stopped ordering, appended while orders stream in.

A customer lapses when ``n_days`` pass after an order's arrival without another. One Structured Streaming
query reads the raw order files and keeps each order's first arrival in the state store, as the order stream
does. After every micro-batch a small table holds each customer's latest arrival and whether its alert is out.
The clock is the latest arrival of any row so far, so alerts don't depend on when the job runs.

Arrivals are first reduced to their earliest and latest per customer and stretch of ``n_days``: within such a
stretch nobody lapses, and a wholesale customer's many orders shrink to a few rows before they are put in order.

A micro-batch reads the customers' table of the one before and overwrites its own output, so a batch that is
replayed after a stop gives the same alerts again in the same place: none is lost, none repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.session import cut_lineage
from shoplens.sources.tables import RAW_SCHEMAS
from shoplens.streaming.arrivals import FIRST_ARRIVAL_ORDERS_SQL, accept
from shoplens.streaming.order_stream import ARRIVAL, raw_order_stream, run_batches

ROW_COLUMNS = ["customer_id", "order_date", "product_id", "quantity", "total_amount"]
N_DAYS = 90
DAY = 24 * 60 * 60 * 1_000_000  # microseconds; days of 24 hours in every time zone
CUSTOMERS = "customer_id string, last long, alerted boolean"


def advance(arrivals: DataFrame, customers: DataFrame, clock: int, n_days: int = N_DAYS) -> DataFrame:
    """Each customer's stretches of orders after new ``arrivals``, with ``lapsed`` where a new alert is due.

    ``arrivals`` has ``customer_id`` and ``at``, ``customers`` the columns of ``CUSTOMERS``; all times are in
    microseconds. Arrivals up to a customer's known latest one change nothing. The row without ``next`` is the
    customer's latest.
    """
    length = n_days * DAY
    new = (arrivals.groupBy("customer_id", F.expr(f"at div {length}").alias("stretch"))
           .agg(F.min("at").alias("since"), F.max("at").alias("last"))
           .select("customer_id", "since", "last", F.lit(False).alias("alerted"), F.lit(None).cast("long").alias("known")))
    known = customers.select("customer_id", F.col("last").alias("since"), "last", "alerted", F.col("last").alias("known"))
    own = Window.partitionBy("customer_id")
    rows = (new.unionByName(known).withColumn("upto", F.max("known").over(own))
            .where("known IS NOT NULL OR upto IS NULL OR last > upto")
            .withColumn("since", F.greatest("since", "upto")))
    return (rows.withColumn("next", F.lead("since").over(own.orderBy("since", "last")))
            .withColumn("lapsed", ~F.col("alerted") & (F.col("last") + length < F.coalesce("next", F.lit(clock))))
            .select("customer_id", "last", "next", "alerted", "lapsed"))


def process_batch(batch: DataFrame, batch_id: int, customers: DataFrame, products: DataFrame, root: str, n_days: int) -> None:
    """Append the alerts that a micro-batch makes due; safe to run again for the same ``batch_id``."""
    spark = batch.sparkSession
    touched = cut_lineage(batch.select("order_id", "latest", *[F.col(f"first.{c}").alias(c) for c in ARRIVAL + ROW_COLUMNS]))
    clock = touched.agg(F.max(F.unix_micros("latest"))).first()[0]
    before = spark.createDataFrame([], CUSTOMERS)
    if batch_id:  # two tables take turns: the last batch's is read, the one before it replaced
        before = spark.read.schema(CUSTOMERS).parquet(f"{root}/customers_{(batch_id - 1) % 2}")
        last_clock = spark.read.schema("clock long").parquet(f"{root}/clock_{(batch_id - 1) % 2}").first()[0]
        clock = max((c for c in (clock, last_clock) if c is not None), default=None)
    arrivals = accept(touched, customers, products, keep=["ingested_at"]).select("customer_id", F.unix_micros("ingested_at").alias("at"))
    rows = cut_lineage(advance(arrivals, before, clock or 0, n_days))
    (rows.where("lapsed").select("customer_id", F.timestamp_micros("last").alias("last_arrival"),
                                 F.timestamp_micros(F.col("last") + n_days * DAY).alias("lapsed_at"))
     .write.mode("overwrite").parquet(f"{root}/alerts/batch_id={batch_id}"))
    (rows.where("next IS NULL").select("customer_id", "last", F.expr("alerted OR lapsed").alias("alerted"))
     .write.mode("overwrite").parquet(f"{root}/customers_{batch_id % 2}"))
    spark.createDataFrame([(clock,)], "clock long").write.mode("overwrite").parquet(f"{root}/clock_{batch_id % 2}")


def run_lapse_alerts(spark: SparkSession, source_dir: str, customers: DataFrame, products: DataFrame, root: str,
                     n_days: int = N_DAYS, file_glob: str | None = None, max_files_per_trigger: int | None = None,
                     max_batches: int | None = None) -> None:
    """Process every raw order file not read so far, oldest first, and append the alerts below ``root``.

    Files should come in order of arrival, in any order within one micro-batch. An order that turns up later than
    its time counts from its time on, but an alert that is out stays. Keep ``n_days`` the same for one ``root``.
    """
    raw = raw_order_stream(spark, source_dir, file_glob, max_files_per_trigger)
    typed = raw.select(*[F.col(c).cast(t).alias(c) for c, t in RAW_SCHEMAS["raw_orders"]])
    firsts = typed.groupBy("order_id").agg(F.min(F.struct(*ARRIVAL, *ROW_COLUMNS)).alias("first"), F.max("ingested_at").alias("latest"))
    run_batches(firsts, lambda batch, batch_id: process_batch(batch, batch_id, customers, products, root, n_days),
                f"{root}/_checkpoint", max_batches)


def lapse_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts so far, one per lapse: ``customer_id``, ``last_arrival``, ``lapsed_at``."""
    return spark.read.parquet(f"{root}/alerts").select("customer_id", "last_arrival", "lapsed_at")


# Reference statement in DuckDB SQL, continuing cleaning.CLEANED_TABLES_SQL.
CUSTOMER_LAPSE_ALERTS_SQL = FIRST_ARRIVAL_ORDERS_SQL + f"""
, timed AS (
  SELECT s.customer_id, f.ingested_at AS last_arrival, f.ingested_at + INTERVAL {24 * N_DAYS} HOUR AS lapsed_at,
         lead(f.ingested_at) OVER (PARTITION BY s.customer_id ORDER BY f.ingested_at) AS next_arrival
  FROM stream_orders s JOIN first_arrival f USING (order_id))
SELECT customer_id, last_arrival, lapsed_at FROM timed
WHERE lapsed_at < coalesce(next_arrival, (SELECT max(ingested_at) FROM raw_orders))
"""
