"""Customers under several ids. All names and ids are made up for the tests."""

import datetime as dt
import random

from shoplens.operators.customer_merge import merge_customer_ids, same_customers
from shoplens.plans import sales_jobs
from tests.fixtures import CUSTOMERS, ORDERS


def one_edit_apart(a, b):
    """Whether two names are equal but for one letter at most."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_people_equal_all_pairs(spark):
    rng = random.Random(8)
    rows = [(f"C{i:03}", "".join(rng.choice("ab") for _ in range(rng.randrange(3, 8))), None, dt.date(2024, 1, rng.randrange(1, 9))) for i in range(90)]
    rows += [("C900", None, None, dt.date(2024, 1, 1)), ("C901", "ab", None, None), ("C902", " ", None, dt.date(2024, 1, 1))]
    person = {r[0]: r[0] for r in rows}
    links = [(a[0], b[0]) for a in rows[:90] for b in rows[:90] if a[3] == b[3] and one_edit_apart(a[1], b[1])]
    for _ in rows:
        for a, b in links:
            person[a] = person[b] = min(person[a], person[b])
    found = same_customers(spark.createDataFrame(rows, CUSTOMERS), max_chance=float("inf"))
    assert {r.customer_id: r.person for r in found.collect()} == person


def test_copies_are_merged_but_namesakes_are_not(spark):
    rng = random.Random(9)
    day = lambda: dt.date(2023, 1, 1) + dt.timedelta(days=rng.randrange(60))
    rows = [(f"C{i:04}", f"Ann Common{rng.choice('xyz')}", "North", day()) for i in range(900)]  # many share name and day
    rare = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(12)) for _ in range(40)]
    rows += [(f"D{i:04}", name, "South", dt.date(2023, 1, 1 + i % 28)) for i, name in enumerate(rare)]
    rows += [(f"E{i:04}", name[:5].upper() + name[6:], "West", dt.date(2023, 1, 1 + i % 28)) for i, name in enumerate(rare)]
    found = {r.customer_id: r.person for r in same_customers(spark.createDataFrame(rows, CUSTOMERS)).collect()}
    assert found == {r[0]: r[0].replace("E", "D") for r in rows}


def test_orders_come_under_one_id(spark):
    customers = spark.createDataFrame([("C1", "A", None, None), ("C2", None, None, None), ("c2", None, None, None)], CUSTOMERS)
    orders = spark.createDataFrame([(f"O{i}", c, None, "P1", 1, 1.0) for i, c in enumerate(["C1", "c1 ", "C2", "c2", "C3", None])], ORDERS)
    found = {(r.order_id, r.customer_id, r.given_id) for r in merge_customer_ids(orders, customers).collect()}
    assert found == {("O0", "C1", "C1"), ("O1", "C1", "c1 "), ("O2", "C2", "C2"), ("O3", "C2", "c2")}


def test_no_known_order_is_lost(spark, data_root):
    merged = sales_jobs.merge_customer_ids_job(spark, f"{data_root}/sf0.001")
    known = sales_jobs.drop_orphans_job(spark, f"{data_root}/sf0.001")
    assert known.join(merged, "order_id", "left_anti").count() == 0
    assert merged.count() == merged.select("order_id").distinct().count()
