"""Sales-side jobs over a data folder holding ``raw_customers``, ``raw_products`` and ``raw_orders``.

Each job takes ``(spark, data_dir)``, cleans the raw tables it needs (lazily; Spark plans the
cleaning and the analysis as one query) and returns the result DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import (affinity, approx, baskets, cleaning, clusters, cohorts, customer_merge, customers, generate,
                                price_history, recovery, sales, unusual_days)
from shoplens.operators.joins import hot_keys, lookup_join
from shoplens.session import data_path
from shoplens.sources.tables import read_raw_sales
from shoplens.streaming import arrivals


@dataclass
class CleanTables:
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    raw_orders: DataFrame

    def hot(self, key: str) -> DataFrame:
        """Hot ids of ``key`` counted on the raw orders (a superset of the cleaned orders)."""
        return hot_keys(self.raw_orders, key)


def clean_tables(spark: SparkSession, data_dir: str) -> CleanTables:
    """Cleaned customers, products and orders (orphans removed) of a data folder, as lazy plans."""
    raw_c, raw_p, raw_o = read_raw_sales(spark, data_dir)
    cust = cleaning.clean_customers(raw_c)
    prod = cleaning.clean_products(raw_p)
    return CleanTables(cust, prod, cleaning.cleaned_orders(raw_o, cust, prod), raw_o)


def clean_customers_job(spark, data_dir):
    return cleaning.clean_customers(read_raw_sales(spark, data_dir)[0])


def clean_products_job(spark, data_dir):
    return cleaning.clean_products(read_raw_sales(spark, data_dir)[1])


def clean_orders_job(spark, data_dir):
    return cleaning.clean_orders(read_raw_sales(spark, data_dir)[2])


def drop_orphans_job(spark, data_dir):
    raw_c, raw_p, raw_o = read_raw_sales(spark, data_dir)
    return cleaning.drop_orphans(cleaning.clean_orders(raw_o), cleaning.clean_customers(raw_c),
                                 cleaning.clean_products(raw_p), hot_keys(raw_o, "customer_id"), hot_keys(raw_o, "product_id"))


def quality_report_job(spark, data_dir):
    return cleaning.quality_report(*read_raw_sales(spark, data_dir))


def monthly_revenue_job(spark, data_dir):
    return sales.monthly_revenue(clean_tables(spark, data_dir).orders, unique_orders=True)


def top_products_job(spark, data_dir):
    t = clean_tables(spark, data_dir)
    return sales.top_products(t.orders, t.products)


def revenue_by_category_job(spark, data_dir):
    t = clean_tables(spark, data_dir)
    return sales.revenue_by_category(t.orders, t.products)


def revenue_by_region_job(spark, data_dir):
    t = clean_tables(spark, data_dir)
    return sales.revenue_by_region(t.orders, t.customers, unique_orders=True)


def price_orders_job(spark, data_dir):
    t = clean_tables(spark, data_dir)
    return sales.price_orders(t.orders, t.products, t.hot("product_id"))


def region_monthly_revenue_job(spark, data_dir):
    t = clean_tables(spark, data_dir)
    return sales.region_monthly_revenue(t.orders, t.customers)


def category_monthly_revenue_job(spark, data_dir):
    t = clean_tables(spark, data_dir)
    return sales.category_monthly_revenue(t.orders, t.products)


def top_products_by_region_job(spark, data_dir):
    t = clean_tables(spark, data_dir)
    return sales.top_products_by_region(t.orders, t.customers, hot_customers=t.hot("customer_id"))


def weekly_revenue_job(spark, data_dir):
    return sales.weekly_revenue(clean_tables(spark, data_dir).orders)


def category_region_revenue_job(spark, data_dir):
    t = clean_tables(spark, data_dir)
    # Attaching categories and regions drops orphans too, so they need no lookups of their own.
    return sales.category_region_revenue(cleaning.clean_orders(t.raw_orders), t.products, t.customers, t.hot("product_id"), t.hot("customer_id"))


def amount_mismatch_by_product_month_job(spark, data_dir):
    t = clean_tables(spark, data_dir)
    return sales.amount_mismatch_by_product_month(t.orders, t.products)


def rfm_metrics_job(spark, data_dir):
    return customers.rfm_metrics(clean_tables(spark, data_dir).orders, unique_orders=True)


def rfm_analysis_job(spark, data_dir):
    return customers.rfm_analysis(clean_tables(spark, data_dir).orders, unique_orders=True)


def rfm_segment_counts_job(spark, data_dir):
    return customers.rfm_segment_counts(customers.rfm_analysis(clean_tables(spark, data_dir).orders, unique_orders=True))


def customer_spend_rank_job(spark, data_dir):
    return customers.customer_spend_rank(clean_tables(spark, data_dir).orders)


def customer_summary_frame(spark, data_dir):
    t = clean_tables(spark, data_dir)
    return customers.customer_summary(t.customers, t.orders, customers.rfm_analysis(t.orders, unique_orders=True))


def segment_by_region_job(spark, data_dir):
    t = clean_tables(spark, data_dir)
    return customers.segment_by_region(customers.rfm_analysis(t.orders, unique_orders=True), t.customers)


def assign_cohorts_job(spark, data_dir):
    t = clean_tables(spark, data_dir)
    return cohorts.assign_cohorts(t.orders, t.hot("customer_id"))


def cohort_counts_job(spark, data_dir):
    return cohorts.cohort_counts(clean_tables(spark, data_dir).orders)


def cohort_retention_job(spark, data_dir):
    return cohorts.cohort_retention(cohorts.cohort_counts(clean_tables(spark, data_dir).orders))


def cohort_revenue_job(spark, data_dir):
    return cohorts.cohort_revenue(clean_tables(spark, data_dir).orders)


def new_returning_customers_job(spark, data_dir):
    return cohorts.new_returning_customers(clean_tables(spark, data_dir).orders)


def approx_monthly_active_customers_job(spark, data_dir):
    return approx.approx_monthly_active_customers(clean_tables(spark, data_dir).orders)


def approx_cohort_counts_job(spark, data_dir):
    return approx.approx_cohort_counts(clean_tables(spark, data_dir).orders)


def approx_rfm_scores_job(spark, data_dir):
    return approx.approx_rfm_scores(clean_tables(spark, data_dir).orders)


def generate_orders_job(spark, data_dir) -> DataFrame:
    """Synthetic raw orders over the cleaned customers and products of ``data_dir`` (default sizes, seed 42)."""
    raw_c, raw_p, _ = read_raw_sales(spark, data_dir)
    return generate.generate_orders(spark, cleaning.clean_customers(raw_c), cleaning.clean_products(raw_p))


def recover_rejected_orders_job(spark, data_dir):
    raw_c, raw_p, raw_o = read_raw_sales(spark, data_dir)
    return recovery.recover_rejected_orders(raw_o, cleaning.clean_customers(raw_c), cleaning.clean_products(raw_p))


def repeat_purchase_interval_job(spark, data_dir):
    return cohorts.repeat_purchase_interval(clean_tables(spark, data_dir).orders)


def customer_clusters_job(spark, data_dir):
    return clusters.customer_clusters(customers.rfm_metrics(clean_tables(spark, data_dir).orders, unique_orders=True))


def product_abc_classes_job(spark, data_dir):
    t = clean_tables(spark, data_dir)
    return sales.product_abc_classes(t.orders, t.products)


def category_revenue_forecast_job(spark, data_dir):
    return sales.category_revenue_forecast(category_monthly_revenue_job(spark, data_dir))


def month_close_restatement_job(spark, data_dir):
    raw_c, raw_p, raw_o = read_raw_sales(spark, data_dir)
    accepted = arrivals.accept(arrivals.first_arrivals(raw_o), cleaning.clean_customers(raw_c),
                               cleaning.clean_products(raw_p), keep=["ingested_at"], arrived=raw_o)
    return arrivals.month_close_restatement(accepted)


def order_line_monthly_sales_job(spark, data_dir):
    return baskets.order_line_monthly_sales(spark.read.parquet(data_path(data_dir, "lineitem")),
                                            spark.read.parquet(data_path(data_dir, "orders")))


def products_bought_together_job(spark, data_dir):
    return baskets.products_bought_together(spark.read.parquet(data_path(data_dir, "lineitem")))


def late_price_changes_job(spark, data_dir):
    t = clean_tables(spark, data_dir)
    return price_history.late_price_changes(t.orders, read_raw_sales(spark, data_dir)[1], t.hot("product_id"))


def merge_customer_ids_job(spark, data_dir):
    """Orders of known customers and products, those of a customer with several ids under one."""
    raw_customers, raw_products, raw_orders = read_raw_sales(spark, data_dir)
    merged = customer_merge.merge_customer_ids(cleaning.clean_orders(raw_orders), cleaning.clean_customers(raw_customers), raw_orders=raw_orders)
    return lookup_join(merged, cleaning.clean_products(raw_products), "product_id", "left_semi", spread=["order_id"],
                       hot=hot_keys(raw_orders, "product_id"))


def unusual_revenue_days_job(spark, data_dir):
    return unusual_days.unusual_revenue_days(clean_tables(spark, data_dir).orders)


def frequent_product_sets_job(spark, data_dir):
    return affinity.frequent_product_sets(clean_tables(spark, data_dir).orders)


def product_recommendations_job(spark, data_dir):
    t = clean_tables(spark, data_dir)
    return affinity.product_recommendations(t.orders, t.customers)
