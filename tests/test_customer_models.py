"""Results that no SQL statement gives: customer clusters, fitted prices, and merges stopped half-way."""

import datetime as dt
import math

import numpy as np
import pytest

from shoplens.operators import clusters, customers, listing_prices
from shoplens.plans import listing_jobs, sales_jobs
from shoplens.streaming import daily_merge
from tests.test_streaming import RAW_ORDERS, as_dict, brute_force, dims, made_up_orders


def scaled(rows):
    x = np.log1p(np.maximum(np.array([[r["recency"], r["frequency"], r["monetary"]] for r in rows], dtype=float), 0))
    dev = x.std(axis=0)
    return (x - x.mean(axis=0)) / np.where(dev == 0, 1, dev)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_clusters_have_settled(spark, data_root, folder):
    rows = sales_jobs.customer_clusters_job(spark, f"{data_root}/{folder}").collect()
    x, label = scaled(rows), np.array([r["cluster"] for r in rows])
    assert set(label) == set(range(5))
    centres = np.array([x[label == c].mean(axis=0) for c in range(5)])
    distance = np.linalg.norm(x[:, None] - centres, axis=2)
    own = distance[np.arange(len(x)), label]
    assert (own <= distance.min(axis=1) + 1e-9).mean() >= 0.99


def test_clusters_of_few_different_customers(spark):
    metrics = "customer_id string, recency int, frequency bigint, monetary double"
    rows = [("C1", 1, 1, 5.0), ("C2", 1, 1, 5.0), ("C3", 90, 1, -4.0)]
    got = {r["customer_id"]: r["cluster"] for r in clusters.customer_clusters(spark.createDataFrame(rows, metrics)).collect()}
    assert got["C1"] == got["C2"] != got["C3"]
    assert clusters.customer_clusters(spark.createDataFrame([], metrics)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_expected_prices_are_the_least_squares_fit(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r["row_ord"]: r for r in listing_jobs.listing_expected_price_job(spark, data_dir).collect()}
    rows = listing_jobs.default_filtered(spark, data_dir).filter("selling_price > 0").collect()
    assert len(got) == len(rows)
    levels = sorted({(c, r[c]) for r in rows for c in listing_prices.LABELS})
    design = np.array([[1.0, r["rating"]] + [float(r[c] == v) for c, v in levels] for r in rows])
    price = np.log([r["selling_price"] for r in rows])
    fitted = design @ np.linalg.lstsq(design, price, rcond=None)[0]
    for r, estimate in zip(rows, fitted):
        assert math.isclose(got[r["row_ord"]]["expected_price"], math.exp(estimate), rel_tol=1e-6)


def test_churn_needs_more_than_the_given_days(spark):
    orders = spark.createDataFrame(
        [("O1", "C1", dt.date(2024, 4, 30), "P1", 1, 5.0), ("O2", "C2", dt.date(2024, 1, 31), "P1", 1, 5.0),
         ("O3", "C3", dt.date(2024, 1, 30), "P1", 1, 5.0)],
        "order_id string, customer_id string, order_date date, product_id string, quantity bigint, total_amount double")
    people = spark.createDataFrame([("C1", "North"), ("C2", "North"), ("C3", "")], "customer_id string, region string")
    flags = customers.churn_flags(customers.rfm_analysis(orders), people, n_days=90)
    assert {r["customer_id"]: r["churned"] for r in flags.collect()} == {"C1": False, "C2": False, "C3": True}


def test_merge_resumes_after_the_last_committed_day(spark, scratch, monkeypatch):
    rows = made_up_orders()
    people, goods = dims(spark)
    raw = spark.createDataFrame(rows, RAW_ORDERS)
    real, merged = daily_merge._merge_run, []

    def stops_on_third_day(*args):
        merged.append(args[-1])
        if len(merged) == 3:
            raise RuntimeError("stopped")  # made-up failure for the test
        real(*args)

    monkeypatch.setattr(daily_merge, "_merge_run", stops_on_third_day)
    with pytest.raises(RuntimeError):
        daily_merge.merge_order_batches(spark, raw, people, goods, f"{scratch}/merged", days_per_run=1)
    monkeypatch.setattr(daily_merge, "_merge_run", real)
    rest = daily_merge.merge_order_batches(spark, raw, people, goods, f"{scratch}/merged", days_per_run=1)
    assert rest == [dt.date(2024, 3, 3), dt.date(2024, 3, 4)]
    assert as_dict(daily_merge.merged_orders(spark, f"{scratch}/merged")) == brute_force(rows)
