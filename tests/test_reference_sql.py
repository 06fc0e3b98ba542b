"""Jobs against their DuckDB reference statements on the small and the odd tables."""

import os

import pytest

from shoplens.operators import baskets, cleaning, cohorts, customers, listing_prices, listings, price_history, recovery, sales, unusual_days
from shoplens.plans import listing_jobs, sales_jobs
from shoplens.streaming import arrivals
from tests.compare import assert_same_rows

C = cleaning.CLEANED_TABLES_SQL
CASES = {
    "clean_customers_job": cleaning.CLEAN_CUSTOMERS_SQL,
    "clean_products_job": cleaning.CLEAN_PRODUCTS_SQL,
    "clean_orders_job": cleaning.CLEAN_ORDERS_SQL,
    "drop_orphans_job": cleaning.DROP_ORPHANS_SQL,
    "quality_report_job": cleaning.QUALITY_REPORT_SQL,
    "monthly_revenue_job": C + sales.MONTHLY_REVENUE_SQL,
    "top_products_job": C + sales.TOP_PRODUCTS_SQL,
    "revenue_by_category_job": C + sales.REVENUE_BY_CATEGORY_SQL,
    "revenue_by_region_job": C + sales.REVENUE_BY_REGION_SQL,
    "price_orders_job": C + sales.PRICE_ORDERS_SQL,
    "region_monthly_revenue_job": C + sales.REGION_MONTHLY_REVENUE_SQL,
    "category_monthly_revenue_job": C + sales.CATEGORY_MONTHLY_REVENUE_SQL,
    "top_products_by_region_job": C + sales.TOP_PRODUCTS_BY_REGION_SQL,
    "rfm_metrics_job": C + customers.RFM_METRICS_QUERY_SQL,
    "rfm_analysis_job": C + customers.RFM_ANALYSIS_SQL,
    "rfm_segment_counts_job": C + customers.RFM_SEGMENT_COUNTS_SQL,
    "segment_by_region_job": C + customers.SEGMENT_BY_REGION_SQL,
    "customer_spend_rank_job": C + customers.CUSTOMER_SPEND_RANK_SQL,
    "customer_summary_frame": C + customers.CUSTOMER_SUMMARY_SQL,
    "assign_cohorts_job": C + cohorts.ASSIGN_COHORTS_QUERY_SQL,
    "cohort_counts_job": C + cohorts.COHORT_COUNTS_SQL,
    "cohort_retention_job": C + cohorts.COHORT_RETENTION_SQL,
    "cohort_revenue_job": C + cohorts.COHORT_REVENUE_SQL,
    "new_returning_customers_job": C + cohorts.NEW_RETURNING_CUSTOMERS_SQL,
    "weekly_revenue_job": C + sales.WEEKLY_REVENUE_SQL,
    "category_region_revenue_job": C + sales.CATEGORY_REGION_REVENUE_SQL,
    "amount_mismatch_by_product_month_job": C + sales.AMOUNT_MISMATCH_BY_PRODUCT_MONTH_SQL,
    "recover_rejected_orders_job": C + recovery.RECOVER_REJECTED_ORDERS_SQL,
    "repeat_purchase_interval_job": C + cohorts.REPEAT_PURCHASE_INTERVAL_SQL,
    "month_close_restatement_job": C + arrivals.MONTH_CLOSE_RESTATEMENT_SQL,
    "product_abc_classes_job": C + sales.PRODUCT_ABC_CLASSES_SQL,
    "category_revenue_forecast_job": C + sales.CATEGORY_REVENUE_FORECAST_SQL,
    "order_line_monthly_sales_job": baskets.ORDER_LINE_MONTHLY_SALES_SQL,
    "products_bought_together_job": baskets.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "late_price_changes_job": C + price_history.LATE_PRICE_CHANGES_SQL,
    "unusual_revenue_days_job": C + unusual_days.UNUSUAL_REVENUE_DAYS_SQL,
}
LISTING_CASES = {n[:-4].lower() + "_job": getattr(listings, n)
                 for n in dir(listings) if n.endswith("_SQL") and n != "LISTINGS_SQL"}
LISTING_CASES |= {"listing_quality_report_job": listing_prices.LISTING_QUALITY_REPORT_SQL,
                  "cheapest_offers_job": listing_prices.CHEAPEST_OFFERS_SQL}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", sorted(CASES))
def test_sales_job_matches_reference(spark, data_root, folder, job):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(sales_jobs, job)(spark, data_dir), data_dir, CASES[job])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", sorted(LISTING_CASES))
def test_listing_job_matches_reference(spark, data_root, folder, job):
    data_dir = os.path.join(data_root, folder)
    ordered = job in ("listing_table_job", "top_deals_job")
    assert_same_rows(getattr(listing_jobs, job)(spark, data_dir), data_dir, LISTING_CASES[job], ordered=ordered)


def test_stream_reference_statement_on_odd(spark, data_root, scratch):
    from shoplens.operators.cleaning import clean_customers, clean_products
    from shoplens.sources.tables import read_raw_sales
    from shoplens.streaming import order_stream
    data_dir = os.path.join(data_root, "odd")
    raw_c, raw_p, _ = read_raw_sales(spark, data_dir)
    paths = order_stream.run_order_stream(spark, data_dir, clean_customers(raw_c), clean_products(raw_p),
                                          f"{scratch}/s", file_glob="raw_orders.parquet")
    assert_same_rows(order_stream.stream_orders(spark, paths).select(
        "order_id", "customer_id", "order_date", "product_id", "quantity", "total_amount"),
        data_dir, C + arrivals.STREAM_CLEAN_ORDERS_SQL)


@pytest.mark.parametrize("job", ["drop_orphans_job", "quality_report_job", "price_orders_job", "assign_cohorts_job"])
def test_jobs_with_hot_keys_split(spark, data_root, job):
    """The wholesale customer and the best-selling products are split over several salts."""
    data_dir = os.path.join(data_root, "sf0.01")
    spark.conf.set("shoplens.skew.hotKeyRows", "500")
    try:
        assert_same_rows(getattr(sales_jobs, job)(spark, data_dir), data_dir, CASES[job])
    finally:
        spark.conf.unset("shoplens.skew.hotKeyRows")
