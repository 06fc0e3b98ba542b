"""Plan shape: no Python in the hot path, pruned and pushed-down scans, partial aggregation."""

import os

from pyspark.sql import functions as F

from shoplens.operators import listings
from shoplens.plans import listing_jobs, sales_jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_jobs(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for job in (sales_jobs.monthly_revenue_job, sales_jobs.revenue_by_region_job, sales_jobs.cohort_counts_job,
                sales_jobs.top_products_by_region_job, listing_jobs.listing_kpis_job, listing_jobs.facet_values_job):
        text = plan_text(job(spark, data_dir))
        assert "EvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_scan_is_pruned_and_filter_pushed(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    df = listing_jobs.prepared_listings(spark, data_dir).filter(F.col("brand") == "Norvik").select("brand")
    df.collect()
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(brand), EqualTo(brand,Norvik)]" in text
    assert "ReadSchema: struct<brand:string,selling_price:string>" in text


def test_aggregations_are_partial_before_the_shuffle(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    df = sales_jobs.revenue_by_region_job(spark, data_dir)
    df.collect()
    text = plan_text(df)
    assert "partial_sum" in text and "partial_count" in text


def test_top_n_per_region_is_cut_before_the_shuffle(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    df = sales_jobs.top_products_by_region_job(spark, data_dir)
    df.collect()
    assert "WindowGroupLimit" in plan_text(df)


def test_top_k_panels_use_take_ordered(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    df = listings.top_brands_by_count(listing_jobs.default_filtered(spark, data_dir))
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().executedPlan().toString()
