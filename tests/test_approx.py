import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators import approx, cohorts, customers, listings
from shoplens.plans.sales_jobs import clean_tables
from shoplens.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_approx_distinct_counts_within_five_percent(spark, data_root, folder):
    orders = clean_tables(spark, f"{data_root}/{folder}").orders
    exact = {r["month"]: r["active_customers"] for r in cohorts.new_returning_customers(orders).collect()}
    got = {r["month"]: r["active_customers"] for r in approx.approx_monthly_active_customers(orders).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    exact_cells = {(r[0], r[1]): r[2] for r in cohorts.cohort_counts(orders).collect()}
    approx_cells = {(r[0], r[1]): r[2] for r in approx.approx_cohort_counts(orders).collect()}
    assert set(approx_cells) == set(exact_cells)
    assert all(abs(approx_cells[k] - v) <= 0.05 * v and approx_cells[k] >= 1 for k, v in exact_cells.items())


def test_approx_rfm_scores_within_rank_tolerance(spark):
    # A large made-up customer base, so that the sketches don't hold every value.
    n_cust = 300_000
    ids = F.col("id")
    orders = spark.range(0, 2 * n_cust).select(
        F.concat(F.lit("O"), ids.cast("string")).alias("order_id"),
        F.format_string("C%07d", F.pmod(ids, F.lit(n_cust))).alias("customer_id"),
        F.date_add(F.lit("2023-01-01").cast("date"), F.pmod(F.xxhash64(ids, F.lit(1)), F.lit(730)).cast("int"))
        .alias("order_date"),
        F.lit("P1").alias("product_id"), F.lit(1).cast("bigint").alias("quantity"),
        (F.pmod(F.xxhash64(ids, F.lit(2)), F.lit(100000)) / 100.0).alias("total_amount"))
    orders = orders.filter(F.pmod(F.xxhash64(F.col("order_id")), F.lit(3)) != 0).unionByName(
        orders.filter(F.col("order_id").isin("O0")))
    rank = lambda *order: F.row_number().over(Window.orderBy(*order, "customer_id"))
    ranks = customers.rfm_metrics(orders).select(
        "customer_id", rank(F.desc("recency")).alias("r_rank"), rank("frequency").alias("f_rank"), rank("monetary").alias("m_rank"))
    n = ranks.count()

    def score(rank):
        return F.greatest(F.lit(1), F.floor((F.lit(4) * (F.col(rank) - 1) + n - 2) / (n - 1)))

    exact = ranks.select("customer_id", "r_rank", "f_rank", "m_rank", score("r_rank").alias("er"),
                         score("f_rank").alias("ef"), score("m_rank").alias("em"))
    got = approx.approx_rfm_scores(orders).join(exact, "customer_id")
    assert got.count() == n
    change = [((k * (n - 1) - n + 2 + 3) // 4) + 1 for k in (2, 3, 4)]
    bad = got.filter(
        ((F.col("r_score") != F.col("er")) & ((F.abs(F.col("r_score") - F.col("er")) > 1)
         | (F.least(*[F.abs(F.col("r_rank") - c) for c in change]) > F.lit(0.01 * n))))
        | ((F.col("f_score") != F.col("ef")) & ((F.abs(F.col("f_score") - F.col("ef")) > 1)
           | (F.least(*[F.abs(F.col("f_rank") - c) for c in change]) > F.lit(0.01 * n))))
        | ((F.col("m_score") != F.col("em")) & ((F.abs(F.col("m_score") - F.col("em")) > 1)
           | (F.least(*[F.abs(F.col("m_rank") - c) for c in change]) > F.lit(0.01 * n))))
        | (F.col("rfm_score") != F.col("r_score") + F.col("f_score") + F.col("m_score")))
    assert bad.count() == 0


def test_approx_rfm_exact_on_few_customers(spark, data_root):
    orders = clean_tables(spark, f"{data_root}/sf0.001").orders
    exact = {r["customer_id"]: (r["r_score"], r["f_score"], r["m_score"], r["segment"])
             for r in customers.rfm_analysis(orders).collect()}
    got = {r["customer_id"]: (r["r_score"], r["f_score"], r["m_score"], r["segment"])
           for r in approx.approx_rfm_scores(orders).collect()}
    assert got == exact


def test_approx_price_quantiles_rank_error(spark, data_root):
    df = listings.filter_listings(listings.prepare_listings(read_table(spark, f"{data_root}/sf0.01", "listings")))
    prices = {}
    for r in df.select("brand", "selling_price").collect():
        prices.setdefault(r[0], []).append(r[1])
    for r in listings.approx_listing_price_quantiles(df).collect():
        values = sorted(prices[r["brand"]])
        n = len(values)
        assert r["listings"] == n and r["p50_price"] <= r["p90_price"]
        for q, got in ((0.5, r["p50_price"]), (0.9, r["p90_price"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(p - target) for p in positions) <= math.ceil(0.01 * n)
