"""Each shuffle writes all its rows to disk, so order rows are shuffled no more often than their cleaning needs."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import baskets, cleaning
from shoplens.operators.joins import lookup_join
from shoplens.plans import sales_jobs, written_jobs
from shoplens.sources.tables import  read_raw_sales
from shoplens.streaming import arrivals, daily_merge, order_stream


@pytest.fixture
def large_tables(spark):
    """Plans as for tables that are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffles(df, of="Exchange hashpartitioning("):
    return df._jdf.queryExecution().executedPlan().toString().count(of)


def test_a_lookup_shuffles_its_rows_once(spark, large_tables):
    fact = spark.range(100).select("id", (F.col("id") % 7).alias("key"))
    lookup = spark.range(7).select(F.col("id").alias("key"), F.lit(1).alias("found"))
    # The rows, the lookup table, and the counts of keys for either.
    assert shuffles(lookup_join(fact, lookup, "key", spread=["id"])) == 4


@pytest.mark.parametrize("job, most", [("category_region_revenue", 32), ("month_close_restatement", 16)])
def test_jobs_shuffle_orders_no_more_than_needed(spark, data_root, large_tables, job, most):
    assert shuffles(getattr(sales_jobs, f"{job}_job")(spark, os.path.join(data_root, "sf0.001"))) <= most


def test_whole_orders_are_not_shuffled_to_find_orphans(spark, data_root):
    raw = read_raw_sales(spark, os.path.join(data_root, "sf0.001"))
    customers, products = cleaning.clean_customers(raw[0]), cleaning.clean_products(raw[1])
    assert shuffles(cleaning.tag_orders(raw[2], customers, products)) == 1
    assert shuffles(arrivals.accept(arrivals.first_arrivals(raw[2]), customers, products, arrived=raw[2])) == 1
    assert shuffles(order_stream.judged(raw[2], customers, products)) == 1


def test_churn_flags_do_not_shuffle_orders_to_find_orphans(spark, data_root, monkeypatch):
    given, rfm_analysis = [], written_jobs.customers.rfm_analysis
    monkeypatch.setattr(written_jobs.customers, "rfm_analysis", lambda orders, **kw: given.append(orders) or rfm_analysis(orders, **kw))
    written_jobs.customer_churn_flags_job(spark, os.path.join(data_root, "sf0.001"))
    assert [shuffles(orders) for orders in given] == [1]  # by order id, to keep the first row of each


def test_more_product_pairs_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PAIRS_PER_TASK", 10)
    lines = spark.createDataFrame([(o, p) for o in range(12) for p in (1, 2, 3, 3, 4 + o % 2)] + [(50, 9), (51, None)], "l_orderkey long, l_partkey long")
    together = baskets.products_bought_together(lines, n=2)  # 12 orders of 6 pairs each
    assert shuffles(together, ", 8), REPARTITION_BY_NUM") == 2
    assert sorted(together.collect()) == [
        (1, 1, 2, 12, 1.0), (1, 2, 3, 12, 1.0), (2, 1, 1, 12, 1.0), (2, 2, 3, 12, 1.0), (3, 1, 1, 12, 1.0), (3, 2, 2, 12, 1.0),
        (4, 1, 1, 6, 1.0), (4, 2, 2, 6, 1.0), (5, 1, 1, 6, 1.0), (5, 2, 2, 6, 1.0)]


def test_orders_of_a_single_batch_are_not_compared_again(spark, data_root, scratch):
    raw = read_raw_sales(spark, os.path.join(data_root, "sf0.001"))
    customers, products = cleaning.clean_customers(raw[0]), cleaning.clean_products(raw[1])
    paths = order_stream.OrderStreamPaths(scratch)
    order_stream.process_batch(raw[2], 0, customers, products, paths)
    first = order_stream.stream_orders(spark, paths)
    assert shuffles(first) == 0
    order_stream.process_batch(raw[2], 1, customers, products, paths)  # the same arrivals with another batch number
    second = order_stream.stream_orders(spark, paths)
    assert shuffles(second) == 1


def test_a_merge_stores_first_rows_once(spark, data_root, scratch, monkeypatch):
    checkpointed = []
    monkeypatch.setattr(daily_merge, "cut_lineage", lambda df: checkpointed.append(df.columns) or df)
    raw = read_raw_sales(spark, os.path.join(data_root, "sf0.001"))
    daily_merge.merge_order_batches(spark, raw[2], cleaning.clean_customers(raw[0]), cleaning.clean_products(raw[1]), scratch, days_per_run=5000)
    assert checkpointed == [["customer_id"], ["product_id"]]
    assert spark.read.parquet(f"{scratch}/seen").count() == raw[2].select("order_id").distinct().count()
