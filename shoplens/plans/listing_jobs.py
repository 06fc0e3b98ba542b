"""Listing jobs over a data folder holding the scraped ``listings`` table.

Each job takes ``(spark, data_dir)``, prepares the listings, applies the default filter where the
panel works on filtered rows, and returns the panel's DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import listing_prices
from shoplens.operators import listings as L
from shoplens.sources.files import LISTING_TITLES, read_csv_table
from shoplens.sources.tables import read_table


def prepared_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.prepare_listings(read_table(spark, data_dir, "listings"))


def prepare_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Prepared listings from the scraper's CSV file, whose columns carry its own titles."""
    return L.prepare_listings(read_csv_table(spark, path, "listings", LISTING_TITLES)).drop("row_ord")


def default_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.filter_listings(prepared_listings(spark, data_dir))


def prepare_listings_job(spark, data_dir):
    return prepared_listings(spark, data_dir)


def filter_listings_job(spark, data_dir):
    return default_filtered(spark, data_dir)


def listing_kpis_job(spark, data_dir):
    return L.listing_kpis(default_filtered(spark, data_dir))


def listing_bounds_job(spark, data_dir):
    return L.listing_bounds(prepared_listings(spark, data_dir))


def facet_values_job(spark, data_dir):
    return L.facet_values(prepared_listings(spark, data_dir))


def facet_counts_job(spark, data_dir):
    return L.facet_counts(default_filtered(spark, data_dir))


def top_brands_by_count_job(spark, data_dir):
    return L.top_brands_by_count(default_filtered(spark, data_dir))


def top_brands_by_price_job(spark, data_dir):
    return L.top_brands_by_price(default_filtered(spark, data_dir))


def top_brands_by_discount_job(spark, data_dir):
    return L.top_brands_by_discount(default_filtered(spark, data_dir))


def brand_summary_job(spark, data_dir):
    return L.brand_summary(default_filtered(spark, data_dir))


def rating_distribution_job(spark, data_dir):
    return L.rating_distribution(default_filtered(spark, data_dir))


def storage_distribution_job(spark, data_dir):
    return L.storage_distribution(default_filtered(spark, data_dir))


def price_segments_job(spark, data_dir):
    return L.price_segments(default_filtered(spark, data_dir))


def brand_price_band_counts_job(spark, data_dir):
    return L.brand_price_band_counts(default_filtered(spark, data_dir))


def brand_share_job(spark, data_dir):
    return L.brand_share(default_filtered(spark, data_dir))


def top_deals_job(spark, data_dir):
    return L.top_deals(default_filtered(spark, data_dir))


def listing_table_job(spark, data_dir):
    return L.listing_table(default_filtered(spark, data_dir))


def price_rating_points_job(spark, data_dir):
    return L.price_rating_points(default_filtered(spark, data_dir))


def approx_listing_price_quantiles_job(spark, data_dir):
    return L.approx_listing_price_quantiles(default_filtered(spark, data_dir))


def listing_quality_report_job(spark, data_dir):
    return listing_prices.listing_quality_report(read_table(spark, data_dir, "listings"))


def cheapest_offers_job(spark, data_dir):
    return listing_prices.cheapest_offers(prepared_listings(spark, data_dir))


def listing_expected_price_job(spark, data_dir):
    return listing_prices.listing_expected_price(default_filtered(spark, data_dir))
