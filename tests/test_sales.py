import datetime as dt

from pyspark.sql import functions as F

from shoplens.operators import cohorts, customers, sales
from tests.fixtures import ORDERS, analysis_tables


def test_monthly_revenue(spark):
    _, _, orders = analysis_tables(spark)
    got = [tuple(r) for r in sales.monthly_revenue(orders).collect()]
    assert got == [("2023-01", 360.0, 8), ("2023-02", 432.0, 9)]


def test_top_products_and_categories(spark):
    _, products, orders = analysis_tables(spark)
    assert [tuple(r) for r in sales.top_products(orders, products).collect()] == [
        ("P2", "Gadget", "Electronics", 426.0, 18), ("P1", "Widget", "Tools", 366.0, 17)]
    assert [tuple(r) for r in sales.revenue_by_category(orders, products).collect()] == [
        ("Electronics", 426.0, 18), ("Tools", 366.0, 17)]


def test_revenue_by_region_rounds_half_even(spark):
    cust, _, orders = analysis_tables(spark)
    assert [tuple(r) for r in sales.revenue_by_region(orders, cust).collect()] == [
        ("South", 447.0, 9, 49.67), ("North", 345.0, 8, 43.12)]


def test_rfm_analysis_fixture(spark):
    _, _, orders = analysis_tables(spark)
    got = {r["customer_id"]: r for r in customers.rfm_analysis(orders).collect()}
    expected = {
        "C1": (2, 2, 21.0, 2, 2, 1, 5, "At Risk"), "C2": (1, 3, 63.0, 3, 3, 2, 8, "Loyal Customers"),
        "C3": (34, 1, 30.0, 1, 1, 1, 3, "Lost"), "C4": (2, 2, 81.0, 2, 2, 3, 7, "Potential Loyalists"),
        "C5": (1, 3, 153.0, 4, 4, 4, 12, "Champions"), "C6": (34, 1, 60.0, 1, 1, 2, 4, "At Risk"),
        "C7": (2, 2, 141.0, 3, 3, 3, 9, "Loyal Customers"), "C8": (1, 3, 243.0, 4, 4, 4, 12, "Champions"),
    }
    for cid, exp in expected.items():
        r = got[cid]
        assert (r["recency"], r["frequency"], r["monetary"], r["r_score"], r["f_score"], r["m_score"],
                r["rfm_score"], r["segment"]) == exp


def test_rfm_single_customer_scores_one(spark):
    orders = spark.createDataFrame([("O1", "C1", dt.date(2023, 1, 1), "P1", 1, 5.0)], ORDERS)
    r = customers.rfm_analysis(orders).collect()[0]
    assert (r["recency"], r["r_score"], r["f_score"], r["m_score"], r["segment"]) == (1, 1, 1, 1, "Lost")


def test_cohort_retention_fixture(spark):
    _, _, orders = analysis_tables(spark)
    got = {(r[0], r[1]): r[2] for r in cohorts.cohort_retention(cohorts.cohort_counts(orders)).collect()}
    assert got[("2023-01", 0)] == 1.0 and got[("2023-01", 1)] == 0.75


def test_cohort_offsets_are_calendar_months(spark):
    orders = spark.createDataFrame([
        ("O1", "C1", dt.date(2023, 1, 31), "P1", 1, 1.0), ("O2", "C1", dt.date(2023, 2, 1), "P1", 1, 1.0),
        ("O3", "C1", dt.date(2023, 4, 1), "P1", 1, 1.0), ("O4", "C1", None, "P1", 1, 1.0)], ORDERS)
    tags = {r["order_id"]: (r["order_month"], r["cohort_month"], r["cohort_index"])
            for r in cohorts.assign_cohorts(orders).collect()}
    assert tags == {"O1": ("2023-01", "2023-01", 0), "O2": ("2023-02", "2023-01", 1), "O3": ("2023-04", "2023-01", 3)}
    matrix = cohorts.retention_matrix(cohorts.cohort_retention(cohorts.cohort_counts(orders)))
    assert matrix.columns == ["cohort_month", "0", "1", "3"]


def test_customer_summary_covers_customers_without_orders(spark):
    cust, _, orders = analysis_tables(spark)
    extra = spark.createDataFrame([("C9", "Nobody", "West", dt.date(2023, 5, 1))], cust.schema)
    summary = customers.customer_summary(cust.unionByName(extra), orders, customers.rfm_analysis(orders))
    row = summary.filter(F.col("customer_id") == "C9").collect()[0]
    assert (row["orders"], row["spend"], row["first_order_date"], row["cohort_month"], row["segment"]) == (
        0, 0.0, None, None, None)
    assert summary.count() == 9


def test_spend_rank_unique_and_gap_free(spark):
    _, _, orders = analysis_tables(spark)
    ranks = [r["spend_rank"] for r in customers.customer_spend_rank(orders).orderBy("spend_rank").collect()]
    assert ranks == list(range(1, 9))


def test_retention_matrix_with_given_offsets_stays_lazy(spark):
    _, _, orders = analysis_tables(spark)
    retention = cohorts.cohort_retention(cohorts.cohort_counts(orders))
    matrix = cohorts.retention_matrix(retention, offsets=[0, 1, 2])
    assert matrix.columns == ["cohort_month", "0", "1", "2"]
    rows = {r["cohort_month"]: (r["0"], r["1"], r["2"]) for r in matrix.collect()}
    assert rows["2023-01"] == (1.0, 0.75, None)
