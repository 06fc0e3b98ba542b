"""Phone-listing dashboard panels.

``prepare_listings`` types the scraped text once; ``filter_listings`` applies one facet selection;
every panel is an aggregation of the filtered rows. Panels are global or per-brand aggregates
(map-side partial aggregation, tiny shuffles) or top-k cuts (``TakeOrderedAndProject``), so the
listing rows themselves are shuffled only by the search table's global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numbers import first_number, lenient_number, price_band, round_half_even
from shoplens.functions.text import matches_ci
from shoplens.operators.ranking import global_rank

LISTING_COLUMNS = ["brand", "model", "color", "memory", "storage", "rating", "selling_price", "original_price"]

# Right-closed selling-price bands of the price panels: edges in rupees and their labels.
PRICE_EDGES = [0, 10000, 20000, 30000, 50000, 100000, float("inf")]
PRICE_LABELS = ["Under ₹10K", "₹10K-20K", "₹20K-30K", "₹30K-50K", "₹50K-1L", "Above ₹1L"]

_MEAN_DECIMAL = "decimal(30,6)"  # exact sums of prices, ratings and 1-place percentages


def _mean(col: str) -> F.Column:
    """Mean over non-null values from an exact decimal sum; null when there are none."""
    return F.try_divide(F.sum(F.col(col).cast(_MEAN_DECIMAL)).cast("double"), F.count(col))


def prepare_listings(raw: DataFrame) -> DataFrame:
    """Typed listings: numeric prices and rating, discount, discount %, memory_gb, storage_gb.

    Listings whose selling price is not a number are dropped; repeated listings stay.
    """
    typed = raw.select(
        "row_ord", "brand", "model", "color", "memory", "storage",
        lenient_number(F.col("rating")).alias("rating"),
        lenient_number(F.col("selling_price")).alias("selling_price"),
        lenient_number(F.col("original_price")).alias("original_price"),
    ).filter(F.col("selling_price").isNotNull())
    discount = F.col("original_price") - F.col("selling_price")
    pct = round_half_even(F.try_divide(discount, F.col("original_price")) * F.lit(100.0), 1)
    return typed.select(
        "*",
        discount.alias("discount"),
        F.when(F.col("original_price") != 0, pct).alias("discount_pct"),
        first_number(F.col("memory"), r"[0-9.]+").alias("memory_gb"),
        first_number(F.col("storage"), r"[0-9]+").alias("storage_gb"),
    )


def _chosen(col: str, values: Sequence[str] | None) -> F.Column:
    if values is None:
        return F.col(col).isNotNull()
    if len(values) == 0:
        return F.lit(False)
    return F.col(col).isin(list(values))


def in_selection(brands: Sequence[str] | None = None, memory: Sequence[str] | None = None,
                 storage: Sequence[str] | None = None, min_rating: float = 0.0, rating: F.Column | None = None) -> F.Column:
    """Whether a listing is in the facet selection. An omitted list means any non-null value; an empty list keeps nothing."""
    rating = F.col("rating") if rating is None else rating
    return (_chosen("brand", brands) & _chosen("memory", memory) & _chosen("storage", storage)
            & (rating >= F.lit(float(min_rating))))


def filter_listings(prepared: DataFrame, brands: Sequence[str] | None = None,
                    memory: Sequence[str] | None = None, storage: Sequence[str] | None = None,
                    price_range: tuple[float, float] | None = None, min_rating: float = 0.0) -> DataFrame:
    """The dashboard's facet filter (see :func:`in_selection`), with an optional price range."""
    kept = prepared.filter(in_selection(brands, memory, storage, min_rating))
    if price_range is not None:
        kept = kept.filter(F.col("selling_price").between(float(price_range[0]), float(price_range[1])))
    return kept


def listing_kpis(filtered: DataFrame) -> DataFrame:
    """Listings, distinct brands and the rounded mean price, rating and discount %."""
    agg = filtered.agg(
        F.count(F.lit(1)).alias("listings"), F.count_distinct("brand").alias("brands"),
        _mean("selling_price").alias("p"), _mean("rating").alias("r"), _mean("discount_pct").alias("d"))
    return agg.select(F.col("listings").cast("bigint"), F.col("brands").cast("bigint"),
                      round_half_even(F.col("p"), 0).alias("avg_price"),
                      round_half_even(F.col("r"), 2).alias("avg_rating"),
                      round_half_even(F.col("d"), 1).alias("avg_discount_pct"))


def listing_bounds(prepared: DataFrame) -> DataFrame:
    """Price slider bounds (truncated toward zero) and the row count, before filtering."""
    return prepared.agg(F.min("selling_price").cast("bigint").alias("price_min"),
                        F.max("selling_price").cast("bigint").alias("price_max"),
                        F.count(F.lit(1)).alias("listings"))


def label_sort_key(label: F.Column) -> F.Column:
    """Capacity sort key of a memory or storage label: first number in it, units ignored; 0 when none."""
    return F.coalesce(first_number(label, r"[0-9.]+"), F.lit(0.0))


def facet_values(prepared: DataFrame) -> DataFrame:
    """Filter choices: brands in code-point order; memory and storage labels by capacity key, then first appearance.

    Positions come from one distributed global rank over (facet, order) minus each facet's first
    rank, so no facet's labels are ever sorted in a single task.
    """
    long = prepared.unpivot(["row_ord"], ["brand", "memory", "storage"], "facet", "value")
    distinct = (long.filter(F.col("value").isNotNull())
                .groupBy("facet", "value").agg(F.min("row_ord").alias("first_ord")))
    is_brand = F.col("facet") == "brand"
    keyed = distinct.select("facet", "value", "first_ord",
                            F.when(~is_brand, label_sort_key(F.col("value"))).alias("_num"),
                            F.when(is_brand, F.col("value")).alias("_text"))
    ranked = global_rank(keyed, [F.asc("facet"), F.asc("_num"), F.asc("_text"), F.asc("first_ord")], "_rank")
    starts = ranked.groupBy("facet").agg(F.min("_rank").alias("_start"))  # one row per facet
    return (ranked.join(F.broadcast(starts), "facet")
            .select("facet", "value", (F.col("_rank") - F.col("_start") + 1).cast("int").alias("position"))
            .orderBy("facet", "position"))


def facet_counts(filtered: DataFrame) -> DataFrame:
    """Filtered listings behind each brand, memory and storage value."""
    long = filtered.unpivot([], ["brand", "memory", "storage"], "facet", "value")
    return (long.filter(F.col("value").isNotNull()).groupBy("facet", "value")
            .agg(F.count(F.lit(1)).alias("listings")).orderBy("facet", "value"))


def _brand_counts(filtered: DataFrame) -> DataFrame:
    return filtered.filter(F.col("brand").isNotNull()).groupBy("brand").agg(F.count(F.lit(1)).alias("listings"))


def top_brands_by_count(filtered: DataFrame, n: int = 15) -> DataFrame:
    """The n brands with the most listings, ties by brand."""
    return _brand_counts(filtered).orderBy(F.desc("listings"), F.asc("brand")).limit(n)


def top_brands_by_price(filtered: DataFrame, n: int = 15) -> DataFrame:
    """The n brands with the highest mean selling price (ranked unrounded, shown to 0 places)."""
    means = filtered.filter(F.col("brand").isNotNull()).groupBy("brand").agg(_mean("selling_price").alias("m"))
    top = means.orderBy(F.desc("m"), F.asc("brand")).limit(n)
    return top.select("brand", round_half_even(F.col("m"), 0).alias("avg_price"))


def top_brands_by_discount(filtered: DataFrame, n: int = 15) -> DataFrame:
    """The n brands with the highest mean discount % (null means last), shown to 1 place."""
    means = filtered.filter(F.col("brand").isNotNull()).groupBy("brand").agg(_mean("discount_pct").alias("m"))
    top = means.orderBy(F.desc_nulls_last("m"), F.asc("brand")).limit(n)
    return top.select("brand", round_half_even(F.col("m"), 1).alias("avg_discount_pct"))


def brand_summary(filtered: DataFrame) -> DataFrame:
    """Per brand: listings and rounded mean price, rating and discount %, for all brands."""
    agg = filtered.filter(F.col("brand").isNotNull()).groupBy("brand").agg(
        F.count(F.lit(1)).alias("listings"), _mean("selling_price").alias("p"),
        _mean("rating").alias("r"), _mean("discount_pct").alias("d"))
    return agg.select("brand", F.col("listings").cast("bigint"),
                      round_half_even(F.col("p"), 0).alias("avg_price"),
                      round_half_even(F.col("r"), 2).alias("avg_rating"),
                      round_half_even(F.col("d"), 1).alias("avg_discount_pct")).orderBy("brand")


def rating_distribution(filtered: DataFrame) -> DataFrame:
    """Listings per exact rating value, ascending."""
    return (filtered.filter(F.col("rating").isNotNull()).groupBy("rating")
            .agg(F.count(F.lit(1)).alias("listings")).orderBy("rating"))


def storage_distribution(filtered: DataFrame) -> DataFrame:
    """Listings per storage label in capacity order (the key is computed per label, after grouping)."""
    counts = (filtered.filter(F.col("storage").isNotNull()).groupBy("storage")
              .agg(F.count(F.lit(1)).alias("listings")))
    return (counts.withColumn("sort_key", label_sort_key(F.col("storage")))
            .orderBy("sort_key", "storage"))


def price_segments(filtered: DataFrame, edges: Sequence[float] = PRICE_EDGES,
                   labels: Sequence[str] = PRICE_LABELS) -> DataFrame:
    """Listings and share per right-closed price band, every band present, in band order."""
    band = price_band(F.col("selling_price"), edges, labels)
    counts = filtered.agg(*[F.count_if(band == F.lit(label)).alias(f"b{i}") for i, label in enumerate(labels)])
    stack = ", ".join(f"{i}, '{label}', b{i}" for i, label in enumerate(labels))
    long = counts.selectExpr(f"stack({len(labels)}, {stack}) AS (ordinal, segment, listings)")
    total = F.sum("listings").over(Window.partitionBy(F.lit(1)))  # six rows
    return (long.select("ordinal", "segment", F.col("listings").cast("bigint").alias("listings"),
                        F.try_divide(F.col("listings").cast("double"), total).alias("share"))
            .orderBy("ordinal").drop("ordinal"))


def brand_price_band_counts(filtered: DataFrame) -> DataFrame:
    """Listings per (brand, price band); prices of 0 or less have no band."""
    band = price_band(F.col("selling_price"), PRICE_EDGES, PRICE_LABELS)
    return (filtered.filter(F.col("brand").isNotNull()).select("brand", band.alias("segment"))
            .filter(F.col("segment").isNotNull()).groupBy("brand", "segment")
            .agg(F.count(F.lit(1)).alias("listings")).orderBy("brand", "segment"))


def brand_share(filtered: DataFrame, n: int = 20) -> DataFrame:
    """The n most-listed brands and each one's share of the listings of those n."""
    top = top_brands_by_count(filtered, n)
    total = F.sum("listings").over(Window.partitionBy(F.lit(1)))  # at most n rows
    return (top.select("brand", "listings", (F.col("listings") / total).alias("share"))
            .orderBy(F.desc("listings"), F.asc("brand")))


def top_deals(filtered: DataFrame, n: int = 20) -> DataFrame:
    """The n listings with the largest discount % (nulls last, earlier listing first), ranked 1..n."""
    order = [F.desc_nulls_last("discount_pct"), F.asc("row_ord")]
    top = filtered.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)).cast("int"))
    return ranked.select("rank", *LISTING_COLUMNS, "discount_pct").orderBy("rank")


def search_listings(filtered: DataFrame, pattern: str = "") -> DataFrame:
    """Rows whose brand or model matches the regular expression, ignoring case; an empty pattern keeps all."""
    if not pattern:
        return filtered
    return filtered.filter(matches_ci(F.col("brand"), pattern) | matches_ci(F.col("model"), pattern))


def listing_table(filtered: DataFrame, pattern: str = "") -> DataFrame:
    """Search results ordered by selling price, then listing order."""
    return (search_listings(filtered, pattern).orderBy("selling_price", "row_ord")
            .select(*LISTING_COLUMNS, "discount_pct"))


def price_rating_points(filtered: DataFrame) -> DataFrame:
    """Brand, model, price, rating and discount % of the filtered rows where all five are known."""
    cols = ["brand", "model", "selling_price", "rating", "discount_pct"]
    return filtered.select(*cols).dropna(subset=cols)


def approx_listing_price_quantiles(filtered: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per brand: exact listing count and approximate median and 90th-percentile selling price.

    ``percentile_approx`` keeps a fixed-size sketch per brand (rank error about 1/accuracy of the
    brand's rows), merged map-side, so a dominant brand costs no more than a small one.
    """
    agg = filtered.filter(F.col("brand").isNotNull()).groupBy("brand").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx("selling_price", [0.5, 0.9], accuracy).alias("q"))
    return agg.select("brand", F.col("listings").cast("bigint"), F.col("q")[0].alias("p50_price"),
                      F.col("q")[1].alias("p90_price")).orderBy("brand")


# Reference statements in DuckDB SQL over the view ``listings``; each starts with this prefix,
# which defines ``prepared`` and ``filtered`` (the default filter).
LISTINGS_SQL = r"""
WITH typed AS (
  SELECT row_ord, brand, model, color, memory, storage,
         CASE WHEN regexp_full_match(trim(rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(rating) AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(trim(selling_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(selling_price) AS DOUBLE) END AS selling_price,
         CASE WHEN regexp_full_match(trim(original_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(original_price) AS DOUBLE) END AS original_price
  FROM listings
),
prepared AS (
  SELECT *, original_price - selling_price AS discount,
         CASE WHEN original_price <> 0 THEN round_even((original_price - selling_price) / original_price * 100.0 * 10, 0) / 10 END AS discount_pct,
         TRY_CAST(regexp_extract(memory, '[0-9.]+') AS DOUBLE) AS memory_gb,
         TRY_CAST(regexp_extract(storage, '[0-9]+') AS DOUBLE) AS storage_gb
  FROM typed WHERE selling_price IS NOT NULL
),
filtered AS (
  SELECT * FROM prepared
  WHERE brand IS NOT NULL AND memory IS NOT NULL AND storage IS NOT NULL AND rating >= 0
),
banded AS (
  SELECT *, CASE WHEN selling_price > 0 AND selling_price <= 10000 THEN 0 WHEN selling_price > 10000 AND selling_price <= 20000 THEN 1
                 WHEN selling_price > 20000 AND selling_price <= 30000 THEN 2 WHEN selling_price > 30000 AND selling_price <= 50000 THEN 3
                 WHEN selling_price > 50000 AND selling_price <= 100000 THEN 4 WHEN selling_price > 100000 THEN 5 END AS band
  FROM filtered
),
bands(ordinal, segment) AS (VALUES (0, 'Under ₹10K'), (1, '₹10K-20K'), (2, '₹20K-30K'), (3, '₹30K-50K'), (4, '₹50K-1L'), (5, 'Above ₹1L')),
brand_means AS (
  SELECT brand, count(*) AS listings,
         CAST(sum(CAST(selling_price AS DECIMAL(30,6))) AS DOUBLE) / count(selling_price) AS p,
         CAST(sum(CAST(rating AS DECIMAL(30,6))) AS DOUBLE) / count(rating) AS r,
         CAST(sum(CAST(discount_pct AS DECIMAL(30,6))) AS DOUBLE) / nullif(count(discount_pct), 0) AS d
  FROM filtered GROUP BY brand
)
"""
PREPARE_LISTINGS_SQL = LISTINGS_SQL + "SELECT * FROM prepared"
FILTER_LISTINGS_SQL = LISTINGS_SQL + "SELECT * FROM filtered"
LISTING_KPIS_SQL = LISTINGS_SQL + """
SELECT CAST(count(*) AS BIGINT) AS listings, CAST(count(DISTINCT brand) AS BIGINT) AS brands,
       round_even(CAST(sum(CAST(selling_price AS DECIMAL(30,6))) AS DOUBLE) / nullif(count(selling_price), 0), 0) AS avg_price,
       round_even(CAST(sum(CAST(rating AS DECIMAL(30,6))) AS DOUBLE) / nullif(count(rating), 0) * 100, 0) / 100 AS avg_rating,
       round_even(CAST(sum(CAST(discount_pct AS DECIMAL(30,6))) AS DOUBLE) / nullif(count(discount_pct), 0) * 10, 0) / 10 AS avg_discount_pct
FROM filtered
"""
LISTING_BOUNDS_SQL = LISTINGS_SQL + """
SELECT CAST(trunc(min(selling_price)) AS BIGINT) AS price_min, CAST(trunc(max(selling_price)) AS BIGINT) AS price_max,
       CAST(count(*) AS BIGINT) AS listings FROM prepared
"""
FACET_VALUES_SQL = LISTINGS_SQL + """
, long AS (
  SELECT 'brand' AS facet, brand AS value, min(row_ord) AS first_ord FROM prepared WHERE brand IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'memory', memory, min(row_ord) FROM prepared WHERE memory IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'storage', storage, min(row_ord) FROM prepared WHERE storage IS NOT NULL GROUP BY 2
)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY
         CASE WHEN facet <> 'brand' THEN coalesce(TRY_CAST(regexp_extract(value, '[0-9.]+') AS DOUBLE), 0) END,
         CASE WHEN facet = 'brand' THEN value END COLLATE "C", first_ord) AS INT) AS position
FROM long
"""
FACET_COUNTS_SQL = LISTINGS_SQL + """
SELECT 'brand' AS facet, brand AS value, CAST(count(*) AS BIGINT) AS listings FROM filtered GROUP BY 2
UNION ALL SELECT 'memory', memory, CAST(count(*) AS BIGINT) FROM filtered GROUP BY 2
UNION ALL SELECT 'storage', storage, CAST(count(*) AS BIGINT) FROM filtered GROUP BY 2
"""
TOP_BRANDS_BY_COUNT_SQL = LISTINGS_SQL + """
SELECT brand, CAST(count(*) AS BIGINT) AS listings FROM filtered GROUP BY brand ORDER BY 2 DESC, 1 LIMIT 15
"""
TOP_BRANDS_BY_PRICE_SQL = LISTINGS_SQL + """
SELECT brand, round_even(p, 0) AS avg_price FROM brand_means ORDER BY p DESC, brand LIMIT 15
"""
TOP_BRANDS_BY_DISCOUNT_SQL = LISTINGS_SQL + """
SELECT brand, round_even(d * 10, 0) / 10 AS avg_discount_pct FROM brand_means ORDER BY d DESC NULLS LAST, brand LIMIT 15
"""
BRAND_SUMMARY_SQL = LISTINGS_SQL + """
SELECT brand, CAST(listings AS BIGINT) AS listings, round_even(p, 0) AS avg_price,
       round_even(r * 100, 0) / 100 AS avg_rating, round_even(d * 10, 0) / 10 AS avg_discount_pct
FROM brand_means
"""
RATING_DISTRIBUTION_SQL = LISTINGS_SQL + """
SELECT rating, CAST(count(*) AS BIGINT) AS listings FROM filtered WHERE rating IS NOT NULL GROUP BY 1 ORDER BY 1
"""
STORAGE_DISTRIBUTION_SQL = LISTINGS_SQL + """
SELECT storage, CAST(count(*) AS BIGINT) AS listings,
       coalesce(TRY_CAST(regexp_extract(storage, '[0-9.]+') AS DOUBLE), 0) AS sort_key
FROM filtered WHERE storage IS NOT NULL GROUP BY 1 ORDER BY 3
"""
PRICE_SEGMENTS_SQL = LISTINGS_SQL + """
SELECT b.segment, CAST(count(f.band) AS BIGINT) AS listings,
       count(f.band) / nullif(sum(count(f.band)) OVER (), 0) AS share
FROM bands b LEFT JOIN banded f ON f.band = b.ordinal GROUP BY b.ordinal, b.segment ORDER BY b.ordinal
"""
BRAND_PRICE_BAND_COUNTS_SQL = LISTINGS_SQL + """
SELECT f.brand, b.segment, CAST(count(*) AS BIGINT) AS listings
FROM banded f JOIN bands b ON f.band = b.ordinal GROUP BY 1, 2
"""
BRAND_SHARE_SQL = LISTINGS_SQL + """
SELECT brand, listings, listings / sum(listings) OVER () AS share FROM (
  SELECT brand, CAST(count(*) AS BIGINT) AS listings FROM filtered GROUP BY brand ORDER BY 2 DESC, 1 LIMIT 20)
"""
TOP_DEALS_SQL = LISTINGS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY discount_pct DESC NULLS LAST, row_ord) AS INT) AS rank,
       brand, model, color, memory, storage, rating, selling_price, original_price, discount_pct
FROM filtered ORDER BY discount_pct DESC NULLS LAST, row_ord LIMIT 20
"""
LISTING_TABLE_SQL = LISTINGS_SQL + """
SELECT brand, model, color, memory, storage, rating, selling_price, original_price, discount_pct
FROM filtered ORDER BY selling_price, row_ord
"""
PRICE_RATING_POINTS_SQL = LISTINGS_SQL + """
SELECT brand, model, selling_price, rating, discount_pct FROM filtered
WHERE brand IS NOT NULL AND model IS NOT NULL AND selling_price IS NOT NULL AND rating IS NOT NULL AND discount_pct IS NOT NULL
"""
