import datetime as dt

from pyspark.sql import functions as F

from shoplens.operators import cleaning as C
from tests.fixtures import RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS, raw_orders_rows


def counters(df):
    return {(r["table_name"], r["metric"]): r["value"] for r in df.collect()}


def test_clean_customers_fixture(spark):
    raw = spark.createDataFrame([
        (0, "C1", " Alice ", "north", "2023-01-01"),
        (1, "C2", "Bob", None, "2023-02-01"),
        (2, "C1", " Alice ", "north", "2023-01-01"),
    ], RAW_CUSTOMERS)
    got = {r["customer_id"]: r for r in C.clean_customers(raw).collect()}
    assert set(got) == {"C1", "C2"}
    assert (got["C1"]["name"], got["C1"]["region"]) == ("Alice", "North")
    assert got["C2"]["region"] == "Unknown"
    assert got["C1"]["join_date"] == dt.date(2023, 1, 1)
    c = counters(C.customer_counters(raw))
    assert c[("customers", "duplicate_customers_removed")] == 1
    assert c[("customers", "missing_regions_filled")] == 1


def test_region_edge_cases(spark):
    raw = spark.createDataFrame([
        (0, "C1", "x", "north-east", None), (1, "C2", "x", None, None), (2, "C3", "x", " ", None),
        (3, "C4", "x", " SOUTH\t", None), (4, "C5", "x", " west ", None), (5, "c1", "x", "east", None),
    ], RAW_CUSTOMERS)
    got = {r["customer_id"]: r["region"] for r in C.clean_customers(raw).collect()}
    assert got == {"C1": "North-East", "C2": "Unknown", "C3": "", "C4": "South", "C5": "West", "c1": "East"}


def test_first_row_wins_even_when_later_differs(spark):
    raw = spark.createDataFrame([
        (5, "C1", "late", "west", "2023-01-01"), (2, "C1", "early", None, "2023-01-02"),
    ], RAW_CUSTOMERS)
    row = C.clean_customers(raw).collect()[0]
    assert (row["name"], row["region"], row["join_date"]) == ("early", "Unknown", dt.date(2023, 1, 2))


def test_clean_products_fixture(spark):
    raw = spark.createDataFrame([
        (0, "P1", " Widget ", "tools", "9.999"), (1, "P1", " Widget ", "tools", "9.999"),
        (2, "P2", "Lamp", "garden-tools", " 12.5 "), (3, "P3", None, None, None),
    ], RAW_PRODUCTS)
    got = {r["product_id"]: r for r in C.clean_products(raw).collect()}
    assert (got["P1"]["product_name"], got["P1"]["category"], got["P1"]["unit_price"]) == ("Widget", "Tools", 10.0)
    assert (got["P2"]["category"], got["P2"]["unit_price"]) == ("Garden-Tools", 12.5)
    assert (got["P3"]["product_name"], got["P3"]["category"], got["P3"]["unit_price"]) == (None, None, None)
    assert counters(C.product_counters(raw))[("products", "duplicate_products_removed")] == 1


def test_clean_orders_fixture(spark):
    raw = spark.createDataFrame(raw_orders_rows([
        ("O1", "C1", "2023-01-01", "P1", 1, 10.0),
        ("O2", "C1", "2023-01-02", "P1", -1, 10.0),
        ("O3", "C2", "2023-01-03", "P1", 2, None),
        ("O3", "C2", "2023-01-03", "P1", 2, None),
    ]), RAW_ORDERS)
    kept = C.clean_orders(raw).collect()
    assert [r["order_id"] for r in kept] == ["O1"]
    tags = {r["reject_reason"] for r in C.tag_orders(raw).collect()}
    assert tags == {None, "invalid_quantity", "missing_amount", "duplicate"}
    c = counters(C.order_counters(C.tag_orders(raw)))
    assert c[("orders", "duplicate_orders_removed")] == 1
    assert c[("orders", "invalid_quantity_rows_dropped")] == 1
    assert c[("orders", "missing_amount_rows_dropped")] == 1


def test_order_rule_sequence_and_orphans(spark):
    customers = spark.createDataFrame([("C1",)], "customer_id string")
    products = spark.createDataFrame([("P1",)], "product_id string")
    raw = spark.createDataFrame(raw_orders_rows([
        ("O1", "C1", "2023-01-01", "P1", -1, 5.0),          # bad first copy ...
        ("O1", "C1", "2023-01-01", "P1", 2, 5.0),           # ... hides a good later one
        ("O2", "C1", "2023-01-01 10:30:00", "P1", None, 5.0),  # null quantity with an amount
        ("O3", "C1", "2023-01-01", "P1", None, None),       # both null: missing amount only
        ("O4", "c1", "2023-01-01", "P1", 1, 5.0),           # customer differs by case
        ("O5", "C1 ", "2023-01-01", "P9", 1, 5.0),          # both ids unknown: one orphan
        ("O6", None, None, "P1", 1, -3.456),                # null customer never matches
        ("O7", "C1", None, "P1", 1, -3.455),                # refund, undated: kept
    ]), RAW_ORDERS)
    tagged = {r["row_ord"]: r["reject_reason"] for r in C.tag_orders(raw, customers, products).collect()}
    assert tagged == {0: "invalid_quantity", 1: "duplicate", 2: "invalid_quantity", 3: "missing_amount",
                      4: "orphan", 5: "orphan", 6: "orphan", 7: None}
    kept = C.cleaned_orders(raw, customers, products).collect()
    assert [(r["order_id"], r["order_date"], r["total_amount"]) for r in kept] == [("O7", None, -3.46)]


def test_drop_orphans_exact_text(spark):
    orders = spark.createDataFrame([("O1", "C1", None, "P1", 1, 1.0), ("O2", "C1 ", None, "P1", 1, 1.0)],
                                   "order_id string, customer_id string, order_date date, product_id string, "
                                   "quantity bigint, total_amount double")
    customers = spark.createDataFrame([("C1",)], "customer_id string")
    products = spark.createDataFrame([("P1",)], "product_id string")
    assert [r["order_id"] for r in C.drop_orphans(orders, customers, products).collect()] == ["O1"]


def test_finding_unknown_ids_first_keeps_the_same_orders(spark):
    # Made-up orders: a repeated id, null and unknown customers and products, an id with a space, missing values.
    raw = spark.createDataFrame(raw_orders_rows([
        ("O1", "C1", "2024-01-01", "P1", 1, 1.0), ("O1", "C2", "2024-01-02", "P1", 1, 2.0), ("O2", None, "2024-01-03", "P1", 1, 3.0),
        ("O3", "C2", None, "P2", 2, 4.0), ("O4", "C9", "2024-01-04", "P1", 1, 5.0), ("O5", "C1", "2024-01-05", "P9", 1, 6.0),
        ("O6", "C1 ", "2024-01-06", "P1", 1, 7.0), ("O7", "C2", "2024-01-07", None, 1, 8.0), ("O8", "C1", "2024-01-08", "P1", 1, None),
        (None, "C1", "2024-01-09", "P2", 1, 9.0), (None, "C2", "2024-01-10", "P2", 1, 10.0)]), RAW_ORDERS)
    customers = spark.createDataFrame([("C1",), ("C2",)], "customer_id string")
    products = spark.createDataFrame([("P1",), ("P2",)], "product_id string")
    for rows, kept in ((raw, ["None", "O1", "O3"]), (raw.limit(0), [])):
        plain, first = (C.cleaned_orders(rows, customers, products, ids_first=how) for how in (False, True))
        assert first.columns == plain.columns
        assert sorted(map(repr, first.collect())) == sorted(map(repr, plain.collect()))
        assert sorted(str(r["order_id"]) for r in first.collect()) == kept


def test_quality_report_law_on_odd_data(spark, data_root):
    from shoplens.sources.tables import read_raw_sales
    raw_c, raw_p, raw_o = read_raw_sales(spark, f"{data_root}/odd")
    report = counters(C.quality_report(raw_c, raw_p, raw_o))
    assert len(report) == 7
    cust, prod = C.clean_customers(raw_c), C.clean_products(raw_p)
    kept = C.cleaned_orders(raw_o, cust, prod).count()
    order_counts = sum(v for (t, _), v in report.items() if t == "orders")
    assert raw_o.count() == order_counts + kept
    assert cust.count() == raw_c.select("customer_id").distinct().count()
    tagged = C.tag_orders(raw_o, cust, prod)
    per_reason = dict(tagged.groupBy("reject_reason").count().collect())
    assert per_reason.get("orphan", 0) == report[("orders", "orphaned_orders_dropped")]
    assert tagged.filter(F.col("reject_reason").isNull()).count() == kept


def test_single_rule_helpers(spark):
    raw = spark.createDataFrame(raw_orders_rows([
        ("O1", "C1", "2023-01-01", "P1", 2, 5.0), ("O2", "C1", "2023-01-01", "P1", 0, 5.0),
        ("O3", "C1", "2023-01-01", "P1", None, 5.0), ("O4", "C1", "2023-01-01", "P1", None, None),
        ("O5", None, "2023-01-01", "P1", 1, 1.0),
    ]), RAW_ORDERS)
    kept = [r["order_id"] for r in C.drop_invalid_quantity(raw).collect()]
    assert kept == ["O1", "O4", "O5"]
    assert [r["order_id"] for r in C.drop_missing(raw, ["customer_id", "total_amount"]).collect()] == ["O1", "O2", "O3"]
    filled = C.fill_missing(raw, "customer_id", "Unknown").collect()
    assert [r["customer_id"] for r in filled][-1] == "Unknown"
