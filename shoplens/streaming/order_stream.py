"""Cleaning raw orders as a stream, with monthly and per-customer totals.

One Structured Streaming query reads raw order files. For each micro-batch K the ``foreachBatch`` handler
takes the earliest arrival of every order_id in K, judges it by the cleaning rules and the orphan rule, and
overwrites partition ``batch_id=K`` of ``arrivals`` with it, accepted or not.

Files need not come in order of arrival: of the arrivals that several batches stored for an id the earliest
stands, so one that turns up late replaces the one accepted or rejected before. Orders and totals are read from
these, so a late order updates its own month and customer however old. A batch costs as much as its own rows,
however many orders came before it.

Progress (source offsets, committed batches) lives in the query's checkpoint. A batch that is replayed after a
stop sees the same input and overwrites its own partition, so a restart neither loses nor repeats anything.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.cleaning import ORDER_COLUMNS, has_quantity_and_amount, typed_orders
from shoplens.operators.joins import flag_known, unknown_keys
from shoplens.sources.tables import RAW_SCHEMAS, ddl
from shoplens.streaming.arrivals import customer_totals, first_arrivals, monthly_totals

ARRIVAL = ["ingested_at", "row_ord"]


@dataclass
class OrderStreamPaths:
    """Folders of one order stream: ``root/arrivals``, and its progress in ``root/_progress``."""
    root: str

    @property
    def arrivals(self) -> str:
        return f"{self.root}/arrivals"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_progress"


def judged(rows: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The first arrival of each order_id among ``rows`` as a cleaned order, with ``accepted`` and its time of arrival."""
    first = first_arrivals(rows)
    for lookup, key, known in ((customers, "customer_id", "_customer"), (products, "product_id", "_product")):
        first = flag_known(first, unknown_keys(rows, lookup, key), key, known)
    accepted = has_quantity_and_amount() & F.col("_customer") & F.col("_product")
    # Dates of rejected rows are not read, as unreadable ones stop the job.
    first = first.withColumn("accepted", accepted).withColumn("order_date", F.when(F.col("accepted"), F.col("order_date")))
    return typed_orders(first, keep=["accepted", *ARRIVAL])


def process_batch(batch: DataFrame, batch_id: int, customers: DataFrame, products: DataFrame,
                  paths: OrderStreamPaths) -> None:
    """Store the first arrival of every order id in the batch; safe to run again for the same batch_id."""
    judged(batch, customers, products).write.mode("overwrite").parquet(f"{paths.arrivals}/batch_id={batch_id}")


def raw_order_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw order files of a folder as a stream, oldest file first."""
    reader = spark.readStream.schema(ddl(RAW_SCHEMAS["raw_orders"]))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_batches(source: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, max_batches: int | None = None) -> None:
    """Give all available micro-batches of a stream to ``process``, or stop on purpose after ``max_batches``."""
    done = {"n": 0, "stopped": False}

    def handle(batch: DataFrame, batch_id: int) -> None:
        if max_batches is not None and done["n"] >= max_batches:
            done["stopped"] = True
            raise _Stop(f"stopped before batch {batch_id}")
        process(batch, batch_id)
        done["n"] += 1

    query = (source.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except Exception:
        if not done["stopped"]:
            raise
    finally:
        query.stop()


def run_order_stream(spark: SparkSession, source_dir: str, customers: DataFrame, products: DataFrame,
                     out_root: str, file_glob: str | None = None, max_files_per_trigger: int | None = None,
                     max_batches: int | None = None) -> OrderStreamPaths:
    """Process every available raw order file (trigger ``availableNow``) and return the output paths.

    Files are taken oldest first. With ``max_batches`` the query stops after that many
    micro-batches (a deliberate stop; running again resumes from the checkpoint).
    """
    paths = OrderStreamPaths(out_root)
    source = raw_order_stream(spark, source_dir, file_glob, max_files_per_trigger)
    run_batches(source, lambda batch, batch_id: process_batch(batch, batch_id, customers, products, paths), paths.checkpoint, max_batches)
    return paths


class _Stop(Exception):
    """Raised inside the handler to stop a stream on purpose after ``max_batches`` batches."""


def stream_orders(spark: SparkSession, paths: OrderStreamPaths) -> DataFrame:
    """Accepted orders so far, one row per order_id, with the cleaned order columns."""
    arrivals = spark.read.parquet(paths.arrivals)
    # A batch stores an id once, so arrivals are compared only between batches.
    batches = {file.rpartition("/")[0] for file in arrivals.inputFiles()}
    standing = first_arrivals(arrivals) if len(batches) > 1 else arrivals
    return standing.filter("accepted").select(*ORDER_COLUMNS)


def stream_monthly_revenue(spark: SparkSession, paths: OrderStreamPaths) -> DataFrame:
    """Current monthly revenue and orders of the accepted orders."""
    return monthly_totals(stream_orders(spark, paths))


def stream_customer_totals(spark: SparkSession, paths: OrderStreamPaths) -> DataFrame:
    """Current per-customer orders, spend and first and last order dates."""
    return customer_totals(stream_orders(spark, paths))
