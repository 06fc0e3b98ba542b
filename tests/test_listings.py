from pyspark.sql import functions as F

from shoplens.operators import listings as L
from tests.fixtures import LISTINGS


def prepared(spark, rows):
    return L.prepare_listings(spark.createDataFrame(rows, LISTINGS))


# Listing rows below are made up for the tests.
def row(i, brand="Acme", model="Acme One", memory="4 GB", storage="64 GB", rating="4.0", sell="100", orig="120"):
    return (i, brand, model, "Blue", memory, storage, rating, sell, orig)


def test_prepare_types_and_discounts(spark):
    df = prepared(spark, [row(0, sell="120", orig="100"), row(1, sell="120", orig="0"), row(2, sell="120", orig=None),
                          row(3, sell="sold out"), row(4, sell="12,999"), row(5, sell=" 90 ", orig="100")])
    got = {r["row_ord"]: (r["selling_price"], r["discount"], r["discount_pct"]) for r in df.collect()}
    assert got == {0: (120.0, -20.0, -20.0), 1: (120.0, -120.0, None), 2: (120.0, None, None), 5: (90.0, 10.0, 10.0)}


def test_default_filter_drops_nulls_and_empty_selection(spark):
    df = prepared(spark, [row(0), row(1, rating=None), row(2, memory=None), row(3, storage=None), row(4, brand=None)])
    assert [r["row_ord"] for r in L.filter_listings(df).collect()] == [0]
    empty = L.filter_listings(df, brands=[])
    assert empty.count() == 0
    assert tuple(L.listing_kpis(empty).collect()[0]) == (0, 0, None, None, None)


def test_filter_selection_and_price_range(spark):
    df = prepared(spark, [row(0, sell="100"), row(1, sell="200", brand="Zed"), row(2, sell="300")])
    got = L.filter_listings(df, brands=["Acme"], price_range=(100, 250), min_rating=3.5)
    assert [r["row_ord"] for r in got.collect()] == [0]


def test_price_segments_include_empty_bands(spark):
    df = L.filter_listings(prepared(spark, [row(0, sell="0"), row(1, sell="10000"), row(2, sell="10001")]))
    got = [tuple(r) for r in L.price_segments(df).collect()]
    assert [g[0] for g in got] == L.PRICE_LABELS
    assert got[0] == ("Under ₹10K", 1, 0.5) and got[1] == ("₹10K-20K", 1, 0.5)
    assert all(g[1] == 0 for g in got[2:])


def test_top_deals_nulls_last_and_ties_by_row(spark):
    df = L.filter_listings(prepared(spark, [row(0, sell="90", orig="100"), row(1, orig=None),
                                            row(2, sell="90", orig="100")]))
    got = L.top_deals(df, 3).collect()
    assert [(r["rank"], r["discount_pct"]) for r in got] == [(1, 10.0), (2, 10.0), (3, None)]
    assert [r["original_price"] for r in got] == [100.0, 100.0, None]


def test_brand_share_over_top_n(spark):
    df = L.filter_listings(prepared(spark, [row(0), row(1), row(2), row(3, brand="B"), row(4, brand="C")]))
    got = [tuple(r) for r in L.brand_share(df, 2).collect()]
    assert got == [("Acme", 3, 0.75), ("B", 1, 0.25)]


def test_search_is_case_insensitive_regex(spark):
    df = L.filter_listings(prepared(spark, [row(0, model="Acme S211"), row(1, model="Acme Pro"), row(2)]))
    assert [r["model"] for r in L.listing_table(df, "s21+").collect()] == ["Acme S211"]
    assert len(L.listing_table(df, "").collect()) == 3


def test_facets_and_storage_order(spark):
    df = prepared(spark, [row(0, storage="8 GB"), row(1, storage="1 TB"), row(2, storage="Expandable"),
                          row(3, storage="128 GB"), row(4, memory="512 MB"), row(5, memory="16 GB", brand="acme")])
    facets = L.facet_values(df).collect()
    storage = [r["value"] for r in facets if r["facet"] == "storage"]
    assert storage == ["Expandable", "1 TB", "8 GB", "64 GB", "128 GB"]
    memory = [r["value"] for r in facets if r["facet"] == "memory"]
    assert memory == ["4 GB", "16 GB", "512 MB"]
    assert [r["value"] for r in facets if r["facet"] == "brand"] == ["Acme", "acme"]
    dist = L.storage_distribution(L.filter_listings(df)).collect()
    assert [r["sort_key"] for r in dist] == sorted(r["sort_key"] for r in dist)


def test_brand_means_agree_with_top_panels(spark, data_root):
    from shoplens.sources.tables import read_table
    df = L.filter_listings(L.prepare_listings(read_table(spark, f"{data_root}/odd", "listings")))
    summary = {r["brand"]: r for r in L.brand_summary(df).collect()}
    for r in L.top_brands_by_price(df).collect():
        assert summary[r["brand"]]["avg_price"] == r["avg_price"]
    for r in L.top_brands_by_discount(df).collect():
        assert summary[r["brand"]]["avg_discount_pct"] == r["avg_discount_pct"]
    total = df.count()
    for facet in ("brand", "memory", "storage"):
        assert sum(r["listings"] for r in L.facet_counts(df).filter(F.col("facet") == facet).collect()) == total
