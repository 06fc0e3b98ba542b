"""Jobs that write tables, over a data folder of raw sales tables.

Output goes to a stable folder per job and data folder below the session's shared checkpoint
folder, so a rerun replaces the previous output instead of adding to it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from shoplens.operators import cleaning, customers, listing_index, quarantine, sales
from shoplens.plans import analyst_sql, pipeline
from shoplens.plans.listing_jobs import default_filtered
from shoplens.plans.sales_jobs import clean_tables
from shoplens.session import cut_lineage, data_path, sibling_session, work_path
from shoplens.sources.tables import read_raw_sales
from shoplens.sources.warehouse import load_warehouse, run_query


def output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable output folder of ``job`` for ``data_dir``."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "jobs", job, digest)


def cleaned_dir(spark: SparkSession, data_dir: str) -> str:
    """Clean the raw tables of ``data_dir`` into their stable folder and return that folder."""
    out = output_dir(spark, "clean_raw_tables", data_dir)
    pipeline.clean_raw_tables(spark, *read_raw_sales(spark, data_dir), out)
    return out


def clean_raw_tables_job(spark, data_dir):
    return pipeline.clean_raw_tables(spark, *read_raw_sales(spark, data_dir),
                                     output_dir(spark, "clean_raw_tables", data_dir))


def load_warehouse_job(spark, data_dir):
    return load_warehouse(spark, cleaned_dir(spark, data_dir), output_dir(spark, "warehouse", data_dir))


def build_report_tables_job(spark, data_dir):
    return pipeline.build_report_tables(spark, cleaned_dir(spark, data_dir),
                                        output_dir(spark, "reports", data_dir))


def run_all_job(spark, data_dir):
    return pipeline.run_all(spark, *read_raw_sales(spark, data_dir), output_dir(spark, "run_all", data_dir))


def enriched_orders_job(spark, data_dir):
    """Write the wide order table from the folder's raw tables and return it."""
    t = clean_tables(spark, data_dir)
    out = output_dir(spark, "enriched_orders", data_dir)
    # Attaching the attributes drops orphans too, so they need no lookups of their own.
    sales.enriched_orders(cleaning.clean_orders(t.raw_orders), t.products, t.customers, t.hot("product_id"), t.hot("customer_id")) \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def customer_summary_job(spark, data_dir):
    """Write one profile row per customer from the folder's raw tables and return it."""
    t = clean_tables(spark, data_dir)
    out = output_dir(spark, "customer_summary", data_dir)
    # Profiles and segments both read the orders; kept, they are cleaned once.
    orders = cut_lineage(t.orders.select("order_id", "customer_id", "order_date", "total_amount"))
    customers.customer_summary(t.customers, orders, customers.rfm_analysis(orders, unique_orders=True)) \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _analyst_session(spark: SparkSession, data_dir: str) -> SparkSession:
    """A session of its own in which ``customers``, ``products`` and ``orders`` are the folder's cleaned tables.

    The views are lazy cleaning plans, so Spark plans cleaning and query together. Tables that the
    caller has loaded under these names stay as they are.
    """
    session = sibling_session(spark)
    tables = clean_tables(session, data_dir)
    tables.customers.createOrReplaceTempView("customers")
    tables.products.createOrReplaceTempView("products")
    tables.orders.createOrReplaceTempView("orders")
    return session


def sql_monthly_revenue_job(spark, data_dir):
    return analyst_sql.sql_monthly_revenue(_analyst_session(spark, data_dir))


def sql_top_products_job(spark, data_dir):
    return analyst_sql.sql_top_products(_analyst_session(spark, data_dir))


def sql_revenue_by_region_job(spark, data_dir):
    return analyst_sql.sql_revenue_by_region(_analyst_session(spark, data_dir))


def customer_lifetime_value_job(spark, data_dir):
    return analyst_sql.sql_customer_lifetime_value(_analyst_session(spark, data_dir))


def sql_rfm_scores_job(spark, data_dir):
    return analyst_sql.sql_rfm_scores(_analyst_session(spark, data_dir))


def run_query_job(spark, data_dir):
    """An ad-hoc analyst statement over all three warehouse tables: revenue per category and region."""
    return run_query(_analyst_session(spark, data_dir), analyst_sql.statement("category_region_revenue"))


def run_analyst_sql_job(spark, data_dir):
    """Save the folder's cleaned tables as a warehouse, then run the analyst script on it in another session."""
    load_warehouse_job(spark, data_dir).collect()
    return analyst_sql.run_script(spark, output_dir(spark, "warehouse", data_dir), output_dir(spark, "analyst_results", data_dir))


def customer_churn_flags_job(spark, data_dir):
    """Write one row per ordering customer with its churn flag; return the counts per region and segment."""
    t = clean_tables(spark, data_dir)
    out = output_dir(spark, "customer_churn_flags", data_dir)
    orders = cleaning.cleaned_orders(t.raw_orders, t.customers, t.products, ids_first=True)
    customers.churn_flags(customers.rfm_analysis(orders, unique_orders=True), t.customers).write.mode("overwrite").parquet(out)
    return customers.churn_counts(spark.read.parquet(out))


def reject_orders_job(spark, data_dir):
    """Write the quarantine table (all raw columns and the reason) and return row_ord, order_id, reason."""
    raw_c, raw_p, raw_o = read_raw_sales(spark, data_dir)
    tagged = cleaning.tag_orders(raw_o, cleaning.clean_customers(raw_c), cleaning.clean_products(raw_p))
    out = output_dir(spark, "quarantine", data_dir)
    cleaning.reject_orders(tagged).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("row_ord", "order_id", "reject_reason")


def listing_totals_job(spark, data_dir):
    """Write the totals of every brand, memory and storage choice and return them."""
    out = output_dir(spark, "listing_totals", data_dir)
    listing_index.listing_totals(default_filtered(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def search_listings_with_typos_job(spark, data_dir, search="zefyra pro"):
    """Save the search index of the filtered listings and return what ``search`` finds in it."""
    out = output_dir(spark, "listing_search", data_dir)
    listing_index.save_search_index(default_filtered(spark, data_dir), out)
    return listing_index.search_with_typos(spark, out, search)


def quarantine_unreadable_rows_job(spark, data_dir):
    """Write each raw table in two parts, readable rows and the others, and return the unreadable values."""
    out = output_dir(spark, "readable_exports", data_dir)
    for table in quarantine.CHECKS:
        rows = spark.read.parquet(data_path(data_dir, table))
        rows.filter(quarantine.unreadable(table)).write.mode("overwrite").parquet(f"{out}/quarantine/{table}.parquet")
        rows.filter(~quarantine.unreadable(table)).write.mode("overwrite").parquet(f"{out}/readable/{table}.parquet")
    return quarantine.unreadable_values({t: spark.read.parquet(f"{out}/quarantine/{t}.parquet") for t in quarantine.CHECKS})
