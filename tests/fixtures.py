"""Small hand-built tables for the tests. All names and ids are made up for the tests."""

from __future__ import annotations

import datetime as dt

RAW_CUSTOMERS = "row_ord bigint, customer_id string, name string, region string, join_date string"
RAW_PRODUCTS = "row_ord bigint, product_id string, product_name string, category string, unit_price string"
RAW_ORDERS = ("row_ord bigint, order_id string, customer_id string, order_date string, product_id string, "
              "quantity bigint, total_amount double, ingested_at timestamp")
CUSTOMERS = "customer_id string, name string, region string, join_date date"
PRODUCTS = "product_id string, product_name string, category string, unit_price double"
ORDERS = "order_id string, customer_id string, order_date date, product_id string, quantity bigint, total_amount double"
LISTINGS = ("row_ord bigint, brand string, model string, color string, memory string, storage string, "
            "rating string, selling_price string, original_price string")

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def raw_orders_rows(rows):
    """Add row_ord and an ingestion time one hour apart, in file order."""
    return [(i, *r, T0 + dt.timedelta(hours=i)) for i, r in enumerate(rows)]


def analysis_tables(spark):
    """Eight customers, two products and seventeen orders (customer i has i % 3 + 1 orders)."""
    products = spark.createDataFrame(
        [("P1", "Widget", "Tools", 10.0), ("P2", "Gadget", "Electronics", 20.0)], PRODUCTS)
    customers = spark.createDataFrame(
        [(f"C{i}", f"Customer {i}", "North" if i % 2 else "South", dt.date(2023, 1, 1)) for i in range(1, 9)],
        CUSTOMERS)
    dates = [dt.date(2023, 1, 10), dt.date(2023, 2, 11), dt.date(2023, 2, 12)]
    rows, k = [], 0
    for i in range(1, 9):
        for j in range(i % 3 + 1):
            k += 1
            rows.append((f"O{k}", f"C{i}", dates[j], "P1" if k % 2 == 0 else "P2", 1 + k % 3, float(10 * i + j)))
    orders = spark.createDataFrame(rows, ORDERS)
    return customers, products, orders
