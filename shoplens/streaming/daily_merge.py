"""Daily insert-if-new merges of raw orders into the cleaned orders table.

Raw orders are split into batches by the UTC calendar date of ``ingested_at``. Applying the
batches in date order means: an order_id seen before (in an earlier batch, or earlier in the same
batch by ``ingested_at`` then ``row_ord``) never changes the table, even if its first copy was
rejected; a new order_id is checked and typed by the cleaning rules and inserted unless it is an
orphan.

Pending batches are merged in runs of at most ``days_per_run`` days, oldest first. As batches are ordered by
arrival time, a run gives the same table as its days one by one, and a long backlog doesn't need one set of
Spark jobs per day. Each run writes one folder per table, ``seen/run=K`` (the first row of each new order_id,
accepted or not) and, read from these, ``orders/run=K`` (inserted rows), both carrying ``batch_date``, and
commits by writing ``applied/run=K`` last, with the number of raw rows that each day had. A day is pending while
it has more rows than at its last merge, so a day merged at noon gets its afternoon rows next time, and so do
rows delivered late for an old day. Readers use committed runs only: after a stop, the next merge takes the same
number and overwrites what the unfinished run left, so reruns and restarts neither lose nor repeat rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import cut_lineage
from shoplens.streaming.arrivals import accept, first_arrivals, utc_date


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any storage that Spark can read."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def committed_runs(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the committed runs, ascending."""
    if not path_exists(spark, f"{table_dir}/applied"):
        return []
    return sorted(r[0] for r in spark.read.parquet(f"{table_dir}/applied").select(F.col("run").cast("int")).distinct().collect())


def _rows_merged(spark: SparkSession, table_dir: str) -> dict[dt.date, int]:
    """Raw rows that each applied day had when it was last merged (one entry per day)."""
    if not path_exists(spark, f"{table_dir}/applied"):
        return {}
    days = spark.read.parquet(f"{table_dir}/applied").groupBy("batch_date").agg(F.max_by("raw_rows", "run").alias("raw_rows"))
    return {r.batch_date: r.raw_rows for r in days.collect()}


def applied_batches(spark: SparkSession, table_dir: str) -> list[dt.date]:
    """Dates of the batches already merged."""
    return sorted(_rows_merged(spark, table_dir))


def _committed_rows(spark: SparkSession, table_dir: str, name: str, runs: list[int]) -> DataFrame | None:
    if not runs or not path_exists(spark, f"{table_dir}/{name}"):
        return None
    df = spark.read.parquet(f"{table_dir}/{name}")
    return df.filter(F.col("run").isin(runs))


def merge_order_batches(spark: SparkSession, raw_orders: DataFrame, customers: DataFrame, products: DataFrame,
                        table_dir: str, through: dt.date | None = None, days_per_run: int = 366) -> list[dt.date]:
    """Merge every daily batch with new rows (up to ``through``) and return their dates.

    One count per day of arrivals is collected, from the column of arrival times alone; the order rows stay on the cluster.
    """
    merged = _rows_merged(spark, table_dir)
    counts = raw_orders.groupBy(utc_date(F.col("ingested_at")).alias("batch_date")).agg(F.count(F.lit(1)).alias("n"))
    arrived = {r.batch_date: r.n for r in counts.collect()}
    pending = sorted(day for day, n in arrived.items() if n != merged.get(day) and (through is None or day <= through))
    if pending:  # every run looks up the same ids
        customers, products = cut_lineage(customers.select("customer_id")), cut_lineage(products.select("product_id"))
    for start in range(0, len(pending), days_per_run):
        days = pending[start:start + days_per_run]
        _merge_run(spark, raw_orders, customers, products, table_dir, {day: arrived[day] for day in days})
    return pending


def _merge_run(spark: SparkSession, raw_orders: DataFrame, customers: DataFrame, products: DataFrame,
               table_dir: str, days: dict[dt.date, int]) -> None:
    """Merge the batches of some arrival days and commit them together, with their numbers of raw rows."""
    runs = committed_runs(spark, table_dir)
    run = runs[-1] + 1 if runs else 0
    start = dt.datetime.combine(min(days), dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(max(days) + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    # Bounds on the stored column, so that the scan skips files and row groups of other days.
    batch = (raw_orders.filter((F.col("ingested_at") >= F.lit(start)) & (F.col("ingested_at") < F.lit(end)))
             .withColumn("batch_date", utc_date(F.col("ingested_at"))).filter(F.col("batch_date").isin(list(days))))
    firsts = first_arrivals(batch)
    seen = _committed_rows(spark, table_dir, "seen", runs)
    if seen is not None:
        firsts = firsts.join(seen.select("order_id"), "order_id", "left_anti")
    firsts.write.mode("overwrite").parquet(f"{table_dir}/seen/run={run}")
    firsts = spark.read.schema(firsts.schema).parquet(f"{table_dir}/seen/run={run}")
    accept(firsts, customers, products, keep=["batch_date"]).write.mode("overwrite").parquet(f"{table_dir}/orders/run={run}")
    markers = spark.createDataFrame(list(days.items()), "batch_date date, raw_rows bigint")
    markers.coalesce(1).write.mode("overwrite").parquet(f"{table_dir}/applied/run={run}")


def merged_orders(spark: SparkSession, table_dir: str, first_run: int = 0, last_run: int | None = None) -> DataFrame:
    """The cleaned orders table built by the committed merges, or what the runs from ``first_run`` to ``last_run`` added to it."""
    runs = [r for r in committed_runs(spark, table_dir) if r >= first_run and (last_run is None or r <= last_run)]
    rows = _committed_rows(spark, table_dir, "orders", runs)
    if rows is None:
        raise FileNotFoundError(f"no merged batches under {table_dir}")
    return rows.drop("batch_date", "run")
