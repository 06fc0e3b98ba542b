"""Whole sales jobs: clean and write, load the warehouse, write the report tables, run everything.

Every written table is replaced in full (overwrite), so a rerun after a stop ends with the same
tables and figures and duplicates nothing. Results are read back from the written files, which
cuts the lineage and keeps the returned figures stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import cleaning, cohorts, customers, sales
from shoplens.session import fresh_path
from shoplens.sources.files import csv_sink, read_csv_table
from shoplens.sources.tables import read_clean_table
from shoplens.sources.warehouse import load_warehouse

REPORTS = ["monthly_revenue", "top_products", "rfm_segment_counts", "cohort_retention"]


def clean_raw_tables(spark: SparkSession, raw_customers: DataFrame, raw_products: DataFrame,
                     raw_orders: DataFrame, out_dir: str) -> DataFrame:
    """Clean the raw tables, write customers/products/orders (and the rejected order rows to
    ``quarantine``) under ``out_dir``, and return the seven-row quality report.

    The tagged order rows feed two writes, so they are stored once, which takes less room than a cache. Only rejected rows
    are counted, so the counters read the quarantine.
    """
    cust = cleaning.clean_customers(raw_customers)
    prod = cleaning.clean_products(raw_products)
    cust.write.mode("overwrite").parquet(f"{out_dir}/customers")
    prod.write.mode("overwrite").parquet(f"{out_dir}/products")
    cust_w = read_clean_table(spark, f"{out_dir}/customers", "customers")
    prod_w = read_clean_table(spark, f"{out_dir}/products", "products")
    stored = fresh_path(spark, "tagged-orders")
    cleaning.tag_orders(raw_orders, cust_w, prod_w).write.parquet(stored)
    tagged = spark.read.parquet(stored)
    kept = cleaning.typed_orders(tagged.filter(F.col("reject_reason").isNull()))
    kept.write.mode("overwrite").parquet(f"{out_dir}/orders")
    cleaning.reject_orders(tagged).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    report = (cleaning.customer_counters(raw_customers)
              .unionByName(cleaning.product_counters(raw_products))
              .unionByName(cleaning.order_counters(spark.read.schema(tagged.schema).parquet(f"{out_dir}/quarantine"))))
    report.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/quality_report")
    return spark.read.parquet(f"{out_dir}/quality_report")


def clean_csv_exports(spark: SparkSession, export_dir: str, out_dir: str) -> DataFrame:
    """The cleaning job on CSV exports ``raw_customers.csv``, ``raw_products.csv`` and ``raw_orders.csv``.

    Writes the cleaned tables as headed CSV to ``out_dir/csv`` (and as Parquet to ``out_dir/tables``),
    replacing earlier ones, and returns the quality report.
    """
    raw = [read_csv_table(spark, f"{export_dir}/{name}.csv", name) for name in ("raw_customers", "raw_products", "raw_orders")]
    report = clean_raw_tables(spark, *raw, f"{out_dir}/tables")
    for name, table in zip(("customers", "products", "orders"), cleaned(spark, f"{out_dir}/tables")):
        csv_sink(table, f"{out_dir}/csv/{name}")
    return report


def cleaned(spark: SparkSession, cleaned_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The cleaned customers, products and orders written by :func:`clean_raw_tables`."""
    return tuple(read_clean_table(spark, f"{cleaned_dir}/{n}", n) for n in ("customers", "products", "orders"))


def report_frames(cust: DataFrame, prod: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    """The data behind the four standard sales reports. Cleaned orders have one row each."""
    rfm = customers.rfm_analysis(orders, unique_orders=True)
    return {
        "monthly_revenue": sales.monthly_revenue(orders, unique_orders=True),
        "top_products": sales.top_products(orders, prod),
        "rfm_segment_counts": customers.rfm_segment_counts(rfm),
        "cohort_retention": cohorts.cohort_retention(cohorts.cohort_counts(orders)),
    }


def build_report_tables(spark: SparkSession, cleaned_dir: str, out_dir: str) -> DataFrame:
    """Write the four report tables under ``out_dir`` and return (report_name, rows)."""
    cust, prod, orders = cleaned(spark, cleaned_dir)
    for name, df in report_frames(cust, prod, orders).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/{name}")
    counts = [spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("report_name"), "rows") for name in REPORTS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_all(spark: SparkSession, raw_customers: DataFrame, raw_products: DataFrame, raw_orders: DataFrame,
            root_dir: str) -> DataFrame:
    """Clean, load the warehouse and write the report tables; return (stage, name, value) figures."""
    clean_dir, wh_dir, rep_dir = f"{root_dir}/cleaned", f"{root_dir}/warehouse", f"{root_dir}/reports"
    report = clean_raw_tables(spark, raw_customers, raw_products, raw_orders, clean_dir)
    loaded = load_warehouse(spark, clean_dir, wh_dir)
    reports = build_report_tables(spark, clean_dir, rep_dir)
    figures = (report.select(F.lit("clean").alias("stage"), F.col("metric").alias("name"), "value")
               .unionByName(loaded.select(F.lit("load").alias("stage"), F.col("table_name").alias("name"),
                                          F.col("rows").alias("value")))
               .unionByName(reports.select(F.lit("report").alias("stage"), F.col("report_name").alias("name"),
                                           F.col("rows").alias("value"))))
    figures.coalesce(1).write.mode("overwrite").parquet(f"{root_dir}/figures")
    return spark.read.parquet(f"{root_dir}/figures")


# Reference statements in DuckDB SQL, continuing cleaning.CLEANED_TABLES_SQL: the figures the
# loading, report and whole-run jobs return.
LOAD_WAREHOUSE_SQL = """
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM clean_customers
UNION ALL SELECT 'products', CAST(count(*) AS BIGINT) FROM clean_products
UNION ALL SELECT 'orders', CAST(count(*) AS BIGINT) FROM cleaned_orders
"""
REPORT_COUNTS_SQL = """
, dated AS (SELECT customer_id, year(order_date) * 12 + month(order_date) AS m FROM cleaned_orders WHERE order_date IS NOT NULL),
firsts AS (SELECT customer_id, min(m) AS c FROM dated GROUP BY 1),
cells AS (SELECT DISTINCT f.c, d.m - f.c AS k FROM dated d JOIN firsts f USING (customer_id)),
rfm_n AS (SELECT count(DISTINCT customer_id) AS n FROM cleaned_orders WHERE order_date IS NOT NULL),
report_counts AS (
  SELECT 'monthly_revenue' AS report_name, CAST(count(DISTINCT coalesce(strftime(order_date, '%Y-%m'), '')) AS BIGINT) AS rows FROM cleaned_orders
  UNION ALL SELECT 'top_products', CAST(least(10, count(DISTINCT o.product_id)) AS BIGINT)
            FROM cleaned_orders o JOIN clean_products p USING (product_id) WHERE p.product_name IS NOT NULL AND p.category IS NOT NULL
  UNION ALL SELECT 'rfm_segment_counts', CAST(count(DISTINCT segment) AS BIGINT) FROM rfm_analysis
  UNION ALL SELECT 'cohort_retention', CAST(count(*) AS BIGINT) FROM cells
)
"""
