import datetime as dt
import os

import numpy as np
import pytest

from shoplens.streaming import daily_merge, order_stream, period_reports
from tests.fixtures import RAW_ORDERS

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 3, 1, 8, 0, 0)


def made_up_orders():
    """Raw order rows arriving over four days (made up for the tests): copies arriving later, a bad
    first arrival hiding a good copy, a later-filed copy arriving first, orphans, late orders."""
    r = []

    def add(order_id, cust, date, prod, qty, amount, at):
        r.append((len(r), order_id, cust, date, prod, qty, amount, at))

    add("O1", "C1", "2024-02-01", "P1", 1, 10.0, START)
    add("O2", "C2", "2024-02-02", "P2", -1, 5.0, START + dt.timedelta(hours=1))   # rejected first arrival
    add("O3", "C1", "2023-11-30 09:00:00", "P1", 2, 20.005, START + DAY)           # late order for an old month
    add("O2", "C2", "2024-02-02", "P2", 2, 5.0, START + DAY)                       # later good copy: ignored
    add("O4", "C9", "2024-02-03", "P1", 1, 1.0, START + DAY)                       # orphan
    add("O5", "C2", None, "P2", 3, -4.5, START + 2 * DAY)                          # undated refund
    add("O6", "C1", "2024-02-04", "P2", 1, 7.25, START + 3 * DAY + dt.timedelta(hours=2))
    add("O6", "C1", "2024-02-04", "P2", 9, 99.0, START + 3 * DAY + dt.timedelta(hours=1))  # filed later, arrived first
    add("O1", "C1", "2024-02-01", "P1", 5, 50.0, START + 3 * DAY)                  # very late copy
    add("O7", "C2", "2024-02-05", "P1", None, None, START + 3 * DAY)               # missing amount
    return r


def brute_force(rows, customers=("C1", "C2"), products=("P1", "P2")):
    first = {}
    for row in sorted(rows, key=lambda x: (x[7], x[0])):
        first.setdefault(row[1], row)
    out = {}
    for oid, (_, _, cust, date, prod, qty, amount, _) in first.items():
        if qty is None or qty <= 0 or amount is None or cust not in customers or prod not in products:
            continue
        out[oid] = (cust, dt.date.fromisoformat(date[:10]) if date else None, prod, qty,
                    float(np.rint(amount * 100) / 100))
    return out


def dims(spark):
    customers = spark.createDataFrame([("C1",), ("C2",)], "customer_id string")
    products = spark.createDataFrame([("P1", 1.0), ("P2", 2.0)], "product_id string, unit_price double")
    return customers, products


def write_arrival_files(spark, rows, folder):
    """One Parquet file per arrival day, with increasing modification times (oldest first)."""
    os.makedirs(folder, exist_ok=True)
    by_day = {}
    for row in rows:
        by_day.setdefault(row[7].date(), []).append(row)
    for i, day in enumerate(sorted(by_day)):
        tmp = f"{folder}-parts/{i}"
        spark.createDataFrame(by_day[day], RAW_ORDERS).coalesce(1).write.mode("overwrite").parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        target = f"{folder}/day-{i:03d}.parquet"
        os.link(f"{tmp}/{part}", target)
        os.utime(target, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))


def as_dict(df):
    return {r["order_id"]: (r["customer_id"], r["order_date"], r["product_id"], r["quantity"], r["total_amount"])
            for r in df.collect()}


def test_stream_stop_and_resume_loses_and_repeats_nothing(spark, scratch):
    rows = made_up_orders()
    customers, products = dims(spark)
    source = f"{scratch}/source"
    write_arrival_files(spark, rows, source)
    out = f"{scratch}/stream"
    order_stream.run_order_stream(spark, source, customers, products, out, max_files_per_trigger=1, max_batches=2)
    partial = as_dict(order_stream.stream_orders(spark, order_stream.OrderStreamPaths(out)))
    assert set(partial) == {"O1", "O3"}
    paths = order_stream.run_order_stream(spark, source, customers, products, out, max_files_per_trigger=1)
    expected = brute_force(rows)
    assert as_dict(order_stream.stream_orders(spark, paths)) == expected
    months = {r["month"]: (r["revenue"], r["orders"]) for r in order_stream.stream_monthly_revenue(spark, paths).collect()}
    assert months == {"2024-02": (109.0, 2), "2023-11": (20.0, 1), None: (-4.5, 1)}
    totals = {r["customer_id"]: tuple(r)[1:] for r in order_stream.stream_customer_totals(spark, paths).collect()}
    assert totals == {"C1": (3, 129.0, dt.date(2023, 11, 30), dt.date(2024, 2, 4)), "C2": (1, -4.5, None, None)}


def test_stream_keeps_no_state_per_order(spark, scratch):
    """State would grow with every order that ever came; the stored arrivals suffice."""
    write_arrival_files(spark, made_up_orders(), f"{scratch}/source")
    paths = order_stream.run_order_stream(spark, f"{scratch}/source", *dims(spark), f"{scratch}/stream")
    assert not os.path.exists(f"{paths.checkpoint}/state")


def test_stream_replays_a_failed_batch_without_duplicates(spark, scratch, monkeypatch):
    rows = made_up_orders()
    customers, products = dims(spark)
    source = f"{scratch}/source"
    write_arrival_files(spark, rows, source)
    out = f"{scratch}/stream"
    real = order_stream.process_batch
    state = {"failed": False}

    def failing(batch, batch_id, *args):
        real(batch, batch_id, *args)
        if batch_id == 2 and not state["failed"]:
            state["failed"] = True
            raise RuntimeError("executor lost after writing")  # made-up failure for the test

    monkeypatch.setattr(order_stream, "process_batch", failing)
    with pytest.raises(Exception):
        order_stream.run_order_stream(spark, source, customers, products, out, max_files_per_trigger=1)
    monkeypatch.setattr(order_stream, "process_batch", real)
    paths = order_stream.run_order_stream(spark, source, customers, products, out, max_files_per_trigger=1)
    got = order_stream.stream_orders(spark, paths)
    assert got.count() == len(brute_force(rows))
    assert as_dict(got) == brute_force(rows)


def test_stream_of_files_in_file_order_equals_one_batch(spark, scratch, data_root):
    """Files cut by export position hold arrivals of all days: any of them can bring an earlier first arrival."""
    raw = spark.read.parquet(f"{data_root}/sf0.001/raw_orders.parquet")
    customers = spark.read.parquet(f"{data_root}/sf0.001/raw_customers.parquet").select("customer_id").distinct()
    products = spark.read.parquet(f"{data_root}/sf0.001/raw_products.parquet").select("product_id").distinct()
    raw.repartitionByRange(3, "row_ord").write.parquet(f"{scratch}/raw_orders")
    results = []
    for files in (None, 1):
        paths = order_stream.run_order_stream(spark, f"{scratch}/raw_orders", customers, products, f"{scratch}/out-{files}",
                                              max_files_per_trigger=files)
        results.append((as_dict(order_stream.stream_orders(spark, paths)),
                        order_stream.stream_monthly_revenue(spark, paths).collect()))
    assert len(results[0][0]) > 4000
    assert results[0] == results[1]


def test_daily_merges_in_steps_equal_one_pass(spark, scratch):
    rows = made_up_orders()
    customers, products = dims(spark)
    raw = spark.createDataFrame(rows, RAW_ORDERS)
    table = f"{scratch}/merged"
    first = daily_merge.merge_order_batches(spark, raw, customers, products, table, through=dt.date(2024, 3, 2))
    assert first == [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    assert set(as_dict(daily_merge.merged_orders(spark, table))) == {"O1", "O3"}
    rest = daily_merge.merge_order_batches(spark, raw, customers, products, table)
    assert rest == [dt.date(2024, 3, 3), dt.date(2024, 3, 4)]
    assert daily_merge.merge_order_batches(spark, raw, customers, products, table) == []
    assert as_dict(daily_merge.merged_orders(spark, table)) == brute_force(rows)
    assert daily_merge.applied_batches(spark, table) == [START.date() + i * DAY for i in range(4)]


def test_rows_that_reach_a_merged_day_later_are_merged_too(spark, scratch):
    rows = made_up_orders()
    afternoon = (90, "O8", "C2", "2024-02-01", "P1", 1, 8.0, START + dt.timedelta(hours=6))
    delivered_late = (91, "O9", "C1", "2024-05-01", "P2", 1, 9.0, START + dt.timedelta(hours=7))
    customers, products = dims(spark)
    table, reports = f"{scratch}/merged", f"{scratch}/reports"
    for exported, days in ((rows[:1], 1), (rows[:1], 0), ([*rows, afternoon], 4), ([*rows, afternoon, delivered_late], 1)):
        raw = spark.createDataFrame(exported, RAW_ORDERS)
        assert len(daily_merge.merge_order_batches(spark, raw, customers, products, table)) == days
        assert as_dict(daily_merge.merged_orders(spark, table)) == brute_force(exported)
        assert len(period_reports.refresh(spark, table, reports)) == (days > 0)
    found = {r.period: (r.revenue, r.orders, r.active_customers) for r in period_reports.period_reports(spark, reports).collect()}
    assert found == {"2023-11": (20.0, 1, 1), "2023-Q4": (20.0, 1, 1), "2023": (20.0, 1, 1), "2024-02": (117.0, 3, 2), "2024-Q1": (117.0, 3, 2),
                     "2024-05": (9.0, 1, 1), "2024-Q2": (9.0, 1, 1), "2024": (126.0, 4, 2)}
