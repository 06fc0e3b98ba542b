"""The listings dashboard as one job: prepare once, filter once, write every panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import listings as L
from shoplens.sources.tables import read_table


def dashboard_panels(prepared: DataFrame, filtered: DataFrame, pattern: str = "") -> dict[str, DataFrame]:
    """Every panel: bounds and facet choices from all prepared rows, the rest from the filtered rows."""
    return {
        "listing_bounds": L.listing_bounds(prepared),
        "facet_values": L.facet_values(prepared),
        "listing_kpis": L.listing_kpis(filtered),
        "top_brands_by_count": L.top_brands_by_count(filtered),
        "top_brands_by_price": L.top_brands_by_price(filtered),
        "top_brands_by_discount": L.top_brands_by_discount(filtered),
        "rating_distribution": L.rating_distribution(filtered),
        "storage_distribution": L.storage_distribution(filtered),
        "price_segments": L.price_segments(filtered),
        "brand_share": L.brand_share(filtered),
        "top_deals": L.top_deals(filtered),
        "price_rating_points": L.price_rating_points(filtered),
        "listing_table": L.listing_table(filtered, pattern),
    }


def listing_dashboard(spark: SparkSession, raw_listings: DataFrame, out_dir: str,
                      brands: Sequence[str] | None = None, memory: Sequence[str] | None = None,
                      storage: Sequence[str] | None = None, price_range: tuple[float, float] | None = None,
                      min_rating: float = 0.0, pattern: str = "") -> DataFrame:
    """Write each panel of one filter selection under ``out_dir`` and return (panel, rows).

    The prepared listings are persisted once and shared by every panel (lost blocks are
    recomputed from the scan); panels are replaced on every run.
    """
    prepared = L.prepare_listings(raw_listings).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        filtered = L.filter_listings(prepared, brands, memory, storage, price_range, min_rating)
        names = []
        for name, df in dashboard_panels(prepared, filtered, pattern).items():
            target = df if name in ("listing_table", "price_rating_points") else df.coalesce(1)
            target.write.mode("overwrite").parquet(f"{out_dir}/{name}")
            names.append(name)
    finally:
        prepared.unpersist()
    counts = [spark.read.parquet(f"{out_dir}/{n}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(n).alias("panel"), "rows") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def listing_dashboard_job(spark, data_dir):
    """The default-filter dashboard of the folder's listings."""
    from shoplens.plans.written_jobs import output_dir
    return listing_dashboard(spark, read_table(spark, data_dir, "listings"),
                             output_dir(spark, "listing_dashboard", data_dir))
