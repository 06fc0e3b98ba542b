import os

from shoplens.operators import cleaning
from shoplens.plans import dashboard, pipeline
from shoplens.sources import files
from shoplens.sources.tables import read_raw_sales, read_table
from tests.fixtures import RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS, raw_orders_rows


def test_clean_raw_tables_laws_and_rerun(spark, data_root, scratch):
    raw_c, raw_p, raw_o = read_raw_sales(spark, f"{data_root}/sf0.001")
    out = f"{scratch}/clean"
    first = sorted(map(tuple, pipeline.clean_raw_tables(spark, raw_c, raw_p, raw_o, out).collect()))
    again = sorted(map(tuple, pipeline.clean_raw_tables(spark, raw_c, raw_p, raw_o, out).collect()))
    assert first == again and len(first) == 7
    report = {m: v for _, m, v in first}
    orders = spark.read.parquet(f"{out}/orders")
    order_counters = sum(report[m] for m in cleaning.ORDER_COUNTERS.values())
    assert raw_o.count() == order_counters + orders.count()
    assert spark.read.parquet(f"{out}/customers").count() == raw_c.select("customer_id").distinct().count()
    assert spark.read.parquet(f"{out}/products").count() == raw_p.select("product_id").distinct().count()
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert set(raw_o.columns) <= set(quarantine.columns) and "reject_reason" in quarantine.columns
    assert quarantine.count() == order_counters
    assert orders.select("order_id").distinct().count() == orders.count()


def test_orders_are_counted_by_reading_rejected_rows_only(spark, scratch, monkeypatch):
    counted, order_counters = [], cleaning.order_counters
    monkeypatch.setattr(cleaning, "order_counters", lambda rows: counted.append(rows) or order_counters(rows))
    customers = spark.createDataFrame([(0, "C1", "Ann", "north", None)], RAW_CUSTOMERS)
    products = spark.createDataFrame([(0, "P1", "Widget", "tools", "1.5")], RAW_PRODUCTS)
    good = [("O1", "C1", "2024-01-01", "P1", 1, 1.5), ("O2", "C1", None, "P1", 2, 3.0)]
    # Made-up rows with a defect each: a repeated id, no quantity, no amount, an unknown and a null customer.
    bad = [("O1", "C1", None, "P1", 1, 1.5), ("O3", "C1", None, "P1", 0, 1.5), ("O4", "C1", None, "P1", 1, None),
           ("O5", "C9", None, "P1", 1, 1.5), ("O6", None, None, "P1", 1, 1.5)]
    for name, rows, expected in (("clean", good, [0, 0, 0, 0]), ("mixed", good + bad, [1, 1, 1, 2])):
        raw = spark.createDataFrame(raw_orders_rows(rows), RAW_ORDERS)
        report = {r["metric"]: r["value"] for r in pipeline.clean_raw_tables(spark, customers, products, raw, f"{scratch}/{name}").collect()}
        assert [report[metric] for metric in cleaning.ORDER_COUNTERS.values()] == expected
        assert counted[-1].count() == sum(expected)


def test_run_all_is_idempotent(spark, data_root, scratch):
    raw = read_raw_sales(spark, f"{data_root}/sf0.001")
    a = sorted(map(tuple, pipeline.run_all(spark, *raw, f"{scratch}/all").collect()))
    b = sorted(map(tuple, pipeline.run_all(spark, *raw, f"{scratch}/all").collect()))
    assert a == b
    assert {s for s, _, _ in a} == {"clean", "load", "report"} and len(a) == 14


def test_listing_dashboard_writes_every_panel(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/sf0.001", "listings")
    panels = {r[0]: r[1] for r in dashboard.listing_dashboard(spark, raw, f"{scratch}/dash").collect()}
    assert panels["listing_kpis"] == 1 and panels["price_segments"] == 6
    assert set(panels) == set(os.listdir(f"{scratch}/dash")) - {"_SUCCESS"}


def test_csv_round_trip_binds_by_name(spark, scratch):
    path = f"{scratch}/in.csv"
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up rows: reordered columns, a null token, a doubled quote and surrounding spaces.
        fh.write('region,customer_id,name\n')
        fh.write('north,C1," Al ""Big"" Smith "\n')
        fh.write('NA,C2,Bea\n')
        fh.write(' south ,C3,\n')
    df = files.csv_scan(spark, path, ["customer_id", "name", "region"])
    rows = [tuple(r) for r in df.orderBy("row_ord").collect()]
    assert rows == [(0, "C1", ' Al "Big" Smith ', "north"), (1, "C2", "Bea", None), (2, "C3", None, " south ")]
    files.csv_sink(df, f"{scratch}/out")
    back = files.csv_scan(spark, f"{scratch}/out", ["row_ord", "customer_id", "name", "region"], add_row_ord=False)
    assert sorted(tuple(r)[1:] for r in back.collect()) == sorted(r[1:] for r in rows)


def test_keep_first_across_csv_files(spark, scratch):
    # Made-up export split over two files; the copy in the second file must lose.
    folder = f"{scratch}/export"
    os.makedirs(folder)
    with open(f"{folder}/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write("customer_id,name,region,join_date\n")
        fh.writelines(f"C{i},Name {i},north,2023-01-01\n" for i in range(500))
    with open(f"{folder}/part-1.csv", "w", encoding="utf-8") as fh:
        fh.write("customer_id,name,region,join_date\n")
        fh.write("C7,Later Copy,south,2023-05-05\n")
        fh.writelines(f"D{i},Other {i},east,2023-02-02\n" for i in range(300))
    raw = files.csv_scan(spark, folder, ["customer_id", "name", "region", "join_date"])
    assert sorted(r[0] for r in raw.select("row_ord").collect()) == list(range(801))
    cleaned = {r["customer_id"]: r for r in cleaning.clean_customers(raw).collect()}
    assert len(cleaned) == 800
    assert (cleaned["C7"]["name"], cleaned["C7"]["region"]) == ("Name 7", "North")
