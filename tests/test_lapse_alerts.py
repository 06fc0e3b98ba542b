"""Alerts for customers who stopped ordering. All orders are made up for the tests."""

import datetime as dt
import random
from collections import Counter

from shoplens.operators.cleaning import CLEANED_TABLES_SQL
from shoplens.plans import stream_jobs
from shoplens.streaming import lapse_alerts
from tests.compare import assert_same_rows
from tests.test_streaming import START, dims, write_arrival_files

DAY = dt.timedelta(days=1)


def expected_alerts(rows, n_days):
    """Plain version: walk through each customer's arrivals in order."""
    firsts, clock, out = {}, max(r[7] for r in rows), Counter()
    for row in sorted(rows, key=lambda r: (r[7], r[0])):
        firsts.setdefault(row[1], row)
    arrivals = {}
    for row in firsts.values():
        if row[2] in ("C1", "C2") and row[5] > 0:
            arrivals.setdefault(row[2], set()).add(row[7])
    for customer, times in arrivals.items():
        times = sorted(times)
        for at, after in zip(times, [*times[1:], clock], strict=True):
            if at + n_days * DAY < after:
                out[customer, at, at + n_days * DAY] += 1
    return out


def found_alerts(spark, root):
    return Counter(map(tuple, lapse_alerts.lapse_alerts(spark, root).collect()))


def test_one_alert_per_lapse_in_any_batches_and_after_a_stop(spark, scratch):
    rng = random.Random(5)
    rows = [(i, f"O{rng.randrange(40)}", rng.choice(["C1", "C2", "C9"]), None, "P1", rng.choice([1, 1, 1, -1]), 5.0,
             START + rng.randrange(60) * DAY) for i in range(50)]
    rows += [(90, "O90", "C1", None, "P1", 1, 5.0, START + 70 * DAY), (91, "O91", "C1", None, "P1", 1, 5.0, START + 73 * DAY),  # in time
             (92, "O92", "C1", None, "P1", 1, 5.0, START + 76 * DAY + dt.timedelta(microseconds=1)), (93, "O93", "C9", None, "P1", 1, 5.0, START + 90 * DAY)]
    write_arrival_files(spark, rows, f"{scratch}/orders")
    expected = expected_alerts(rows, 3)
    assert ("C1", START + 73 * DAY, START + 76 * DAY) in expected and ("C1", START + 70 * DAY, START + 73 * DAY) not in expected
    run = lambda root, **how: lapse_alerts.run_lapse_alerts(spark, f"{scratch}/orders", *dims(spark), f"{scratch}/{root}", n_days=3, **how)
    run("whole")
    assert found_alerts(spark, f"{scratch}/whole") == expected
    run("parts", max_files_per_trigger=12, max_batches=2)  # stopped on purpose
    early = found_alerts(spark, f"{scratch}/parts")
    run("parts", max_files_per_trigger=12)
    run("parts", max_files_per_trigger=12)  # nothing new
    assert found_alerts(spark, f"{scratch}/parts") == expected
    assert 0 < len(early) < len(expected) and early <= expected


def test_alerts_equal_the_reference_statement(spark, data_root):
    for folder in ("sf0.01", "odd"):
        result = stream_jobs.customer_lapse_alerts_job(spark, f"{data_root}/{folder}")
        assert_same_rows(result, f"{data_root}/{folder}", CLEANED_TABLES_SQL + lapse_alerts.CUSTOMER_LAPSE_ALERTS_SQL)
