import datetime as dt


from shoplens.operators import generate
from tests.fixtures import CUSTOMERS, ORDERS, PRODUCTS


def dims(spark):
    # Made-up customers and products for the tests.
    customers = spark.createDataFrame(
        [(f"C{i:03d}", f"Name {i}", "North", dt.date(2023, 1, 1)) for i in range(50)], CUSTOMERS)
    products = spark.createDataFrame(
        [(f"P{i:03d}", f"Thing {i}", "Tools", 1.0 + i) for i in range(30)], PRODUCTS)
    return customers, products


def test_generate_orders_laws(spark):
    customers, products = dims(spark)
    df = generate.generate_orders(spark, customers, products, n=1000, seed=3)
    rows = df.collect()
    assert len(rows) == 1040
    assert sorted(r["row_ord"] for r in rows) == list(range(1040))
    assert sum(1 for r in rows if r["quantity"] == -1) == 20
    assert sum(1 for r in rows if r["total_amount"] is None) == 25
    assert len({r["order_id"] for r in rows}) == 1000
    assert all(r["order_id"].startswith("O") and len(r["order_id"]) == 6 for r in rows)
    assert all(dt.date(2023, 1, 1) <= r["order_date"] <= dt.date(2024, 12, 30) for r in rows)
    assert all(1 <= r["quantity"] <= 5 for r in rows if r["quantity"] != -1)
    assert {r["customer_id"] for r in rows} <= {f"C{i:03d}" for i in range(50)}
    prices = {f"P{i:03d}": 1.0 + i for i in range(30)}
    for r in rows:
        if r["quantity"] != -1 and r["total_amount"] is not None:
            assert r["total_amount"] == round(r["quantity"] * prices[r["product_id"]], 2)


def test_generate_orders_same_on_any_layout(spark):
    customers, products = dims(spark)
    a = generate.generate_orders(spark, customers, products, n=300, seed=9).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = generate.generate_orders(spark, customers.repartition(5), products.repartition(2), n=300, seed=9).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_inject_defects_laws(spark):
    rows = [(i, f"O{i:04d}", "C1", dt.date(2023, 1, 1), "P1", 2, 10.0) for i in range(500)]
    df = spark.createDataFrame(rows, "row_ord bigint, " + ORDERS)
    out = generate.inject_defects(df, seed=5).collect()
    assert len(out) == 540
    assert sum(1 for r in out if r["quantity"] == -1) == 20
    assert sum(1 for r in out if r["total_amount"] is None) == 25
    assert sorted(r["row_ord"] for r in out) == list(range(540))
    source = {r[0]: r for r in rows}
    copies = [r for r in out if r["row_ord"] >= 500]
    assert len({r["order_id"] for r in copies}) == 40
    again = generate.inject_defects(df.repartition(7), seed=5).collect()
    assert sorted(map(tuple, out)) == sorted(map(tuple, again))
    for r in out:
        if r["row_ord"] < 500:
            s = source[r["row_ord"]]
            assert r["order_id"] == s[1] and r["customer_id"] == s[2]
