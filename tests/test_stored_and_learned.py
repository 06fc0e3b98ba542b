"""Product sets, recommendations, stored listing tables, quarantine and price history on rows made up for the tests."""

import datetime as dt
import itertools
import random

import pytest

from shoplens.operators import customers, listing_index, listings, price_history, quarantine, sales, unusual_days
from tests.compare import duckdb_rows, normalise
from tests.fixtures import CUSTOMERS, LISTINGS, ORDERS, RAW_PRODUCTS

DAY = dt.date(2024, 1, 1)


def order(n, customer, product, quantity=1, amount=1.0, day=DAY):
    return (f"O{n}", customer, day, product, quantity, amount)


def test_an_order_of_three_lines_counts_once(spark):
    lines = [order(1, "C1", "P1", amount=3.0), order(1, "C1", "P2", amount=4.0), order(1, "C1", "P3", amount=5.0), order(2, "C1", "P1", amount=2.0)]
    orders = spark.createDataFrame(lines, ORDERS)
    people = spark.createDataFrame([("C1", "Ann", "North", DAY)], CUSTOMERS)
    assert sales.monthly_revenue(orders).collect() == [("2024-01", 14.0, 2)]
    assert sales.revenue_by_region(orders, people).collect() == [("North", 14.0, 2, 3.5)]
    assert customers.rfm_metrics(orders).collect() == [("C1", 1, 2, 14.0)]


@pytest.fixture(scope="module")
def phones(spark):
    rows = [(1, "Zefyra", "Zefyra Pro 5", "Blue", "4 GB", "64 GB", "4.5", "10000", "12500"), (2, "Norvik", "Norvik zefira-PRO", None, "4 GB", "128 GB", "4.0", "20000", None),
            (3, "Zefyra", None, "Red", "8 GB", "64 GB", "3.5", "15000", "0"), (4, "Norvik", "Norvik Max", "Red", "8 GB", "128 GB", "4.1", "9000", "9900"),
            (5, "Zefyra", "Zefyra Pro 5", "Blue", "4 GB", "64 GB", "4.5", "10000", "12500")]
    return listings.filter_listings(listings.prepare_listings(spark.createDataFrame(rows, LISTINGS)))


@pytest.mark.parametrize("search, expected", [
    ("zefyra pro", {1: 0, 2: 1, 5: 0}), ("PRO, zefiraa! pro", {1: 2, 2: 1, 5: 2}), ("norvk max", {4: 1}), ("prp", {}), (" - ", dict.fromkeys(range(1, 6), 0)), ("5", {1: 0, 5: 0})])
def test_search_forgives_typos(spark, phones, scratch, search, expected):
    listing_index.save_search_index(phones, f"{scratch}/index")
    found = listing_index.search_with_typos(spark, f"{scratch}/index", search)
    assert {r.row_ord: r.typos for r in found.collect()} == expected


def test_stored_totals_answer_any_selection(phones):
    totals = listing_index.listing_totals(phones)
    for brands, memory, storage in itertools.product((None, ["Zefyra"], ["Zefyra", "Norvik"], []), (None, ["4 GB"]), (None, ["64 GB", "128 GB"])):
        direct = listings.listing_kpis(listings.filter_listings(phones, brands, memory, storage))
        assert listing_index.selection_kpis(totals, brands, memory, storage).collect() == direct.collect()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_tables_match_reference(spark, data_root, folder, scratch):
    from shoplens.plans.listing_jobs import default_filtered

    rows = default_filtered(spark, f"{data_root}/{folder}")
    assert normalise(listing_index.listing_totals(rows).collect()) == normalise(duckdb_rows(f"{data_root}/{folder}", listing_index.LISTING_TOTALS_SQL)[1])
    listing_index.save_search_index(rows, f"{scratch}/index")
    found = listing_index.search_with_typos(spark, f"{scratch}/index", "zefyra pro")
    assert normalise(found.collect()) == normalise(duckdb_rows(f"{data_root}/{folder}", listing_index.SEARCH_WITH_TYPOS_SQL)[1])


def test_unreadable_dates_and_prices(spark):
    texts = {"order_date": {"2024-02-29": True, "2023-02-29": False, "2024-01-05 23:59:59": True, "2024-01-05 24:00:00": False, "2024-1-5": False, "": False,
                            "2024-01-05\n": False, None: True},
             "unit_price": {" 12.50\t": True, "+.5": True, "7.": True, "12,50": False, "NaN": False, "1e3": False, "": False, ".": False, None: True},
             "join_date": {"2024-01-05": True, "2024-01-05 10:00:00": False, "05.01.2024": False}}
    for table, (column, _) in quarantine.CHECKS.items():
        rows = spark.createDataFrame(list(enumerate(texts[column])), f"row_ord long, {column} string")
        assert {r.value for r in quarantine.unreadable_values({table: rows}).collect()} == {t for t, good in texts[column].items() if not good}
        assert rows.filter(~quarantine.unreadable(table)).count() == sum(texts[column].values())


def test_orders_at_an_earlier_price(spark):
    prices = spark.createDataFrame([(1, "P1", "A", "x", "10.00"), (2, "P1", "A", "x", "12"), (3, "P1", "A", "x", "10"), (4, "P1", "A", "x", None),
                                    (5, "P1", "A", "x", "11.5"), (6, "P2", "B", "x", "5")], RAW_PRODUCTS)
    rows = [order(1, "C", "P1", 2, 20.0), order(2, "C", "P1", 2, 23.0), order(3, "C", "P1", 1, 12.0, None), order(4, "C", "P1", 1, 9.0), order(5, "C", "P2", 1, 5.0)]
    found = price_history.late_price_changes(spark.createDataFrame(rows, ORDERS), prices).collect()
    assert {(r.order_id, r.charged_price, r.current_price, r.undercharged) for r in found} == {("O1", 10.0, 11.5, 3.0), ("O3", 12.0, 11.5, -0.5)}


def test_one_odd_day_stands_out(spark):
    rows = [order(i, "C", "P", 1, 100.0 + i % 3, DAY + dt.timedelta(i)) for i in range(40) if i != 33]
    rows[30] = (*rows[30][:5], 500.0)
    found = unusual_days.unusual_revenue_days(spark.createDataFrame(rows, ORDERS)).orderBy("day").collect()
    assert [r.day for r in found] == [DAY + dt.timedelta(i) for i in range(28, 40)]
    assert [(r.day - DAY).days for r in found if r.unusual] == [30, 33]
    assert found[0][1:4] == (101.0, 101.0, 1.4826)
