"""Incremental order jobs over a data folder: the order stream and the daily merges.

The raw orders file of the folder is the stream's source; customers and products are cleaned
from the folder's raw tables and used as static lookups.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shoplens.operators import cleaning
from shoplens.plans.written_jobs import output_dir
from shoplens.session import data_path, is_folder
from shoplens.sources.tables import read_raw_sales
from shoplens.streaming import daily_merge, lapse_alerts, order_stream, period_reports


def _dims(spark: SparkSession, data_dir: str):
    raw_c, raw_p, raw_o = read_raw_sales(spark, data_dir)
    return cleaning.clean_customers(raw_c), cleaning.clean_products(raw_p), raw_o


def _order_files(spark: SparkSession, data_dir: str) -> tuple[str, str | None]:
    """Folder and file pattern of the folder's ``raw_orders``; a table is one file or a folder of part files."""
    source = data_path(data_dir, "raw_orders")
    return (source, None) if is_folder(spark, source) else (data_dir, "raw_orders.parquet")


def run_stream(spark: SparkSession, data_dir: str) -> order_stream.OrderStreamPaths:
    """Run (or resume) the order stream over the folder's ``raw_orders`` file."""
    customers, products, _ = _dims(spark, data_dir)
    source, file_glob = _order_files(spark, data_dir)
    return order_stream.run_order_stream(spark, source, customers, products, output_dir(spark, "order_stream", data_dir), file_glob=file_glob)


def customer_lapse_alerts_job(spark, data_dir):
    """Read the order files that are new and return all alerts for customers who stopped ordering."""
    customers, products, _ = _dims(spark, data_dir)
    source, file_glob = _order_files(spark, data_dir)
    root = output_dir(spark, "lapse_alerts", data_dir)
    lapse_alerts.run_lapse_alerts(spark, source, customers, products, root, file_glob=file_glob)
    return lapse_alerts.lapse_alerts(spark, root)


def stream_clean_orders_job(spark, data_dir):
    return order_stream.stream_orders(spark, run_stream(spark, data_dir))


def stream_monthly_revenue_job(spark, data_dir):
    return order_stream.stream_monthly_revenue(spark, run_stream(spark, data_dir))


def stream_customer_totals_job(spark, data_dir):
    return order_stream.stream_customer_totals(spark, run_stream(spark, data_dir))


def merge_order_batches_job(spark, data_dir):
    """Merge all pending daily batches of the folder's raw orders and return the merged table."""
    return daily_merge.merged_orders(spark, _merge(spark, data_dir))


def _merge(spark: SparkSession, data_dir: str) -> str:
    customers, products, raw_orders = _dims(spark, data_dir)
    table_dir = output_dir(spark, "order_merges", data_dir)
    daily_merge.merge_order_batches(spark, raw_orders, customers, products, table_dir)
    return table_dir


def refresh_reports_job(spark, data_dir):
    """Merge the pending daily batches, add their orders to the stored period totals and return the reports."""
    table_dir = _merge(spark, data_dir)
    reports = output_dir(spark, "period_reports", data_dir)
    period_reports.refresh(spark, table_dir, reports)
    return period_reports.period_reports(spark, reports)
