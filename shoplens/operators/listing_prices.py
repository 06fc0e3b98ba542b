"""Price comparison over the prepared phone listings, and a report on listings the dashboard loses."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.numbers import lenient_number
from shoplens.functions.text import strip_ws
from shoplens.operators.listings import LISTING_COLUMNS, LISTINGS_SQL, in_selection

LABELS = ["brand", "memory", "storage"]


def listing_quality_report(raw: DataFrame) -> DataFrame:
    """Five counters of the scraped listings: all rows, unreadable prices, rows dropped for want of a selling
    price, prepared rows that the default filter hides, and repeats of an earlier row.

    Equal rows are grouped first; every counter is then a weighted sum over the different rows.
    """
    groups = raw.groupBy(*LISTING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    selling, original = lenient_number(F.col("selling_price")), lenient_number(F.col("original_price"))
    unreadable = ((F.col("selling_price").isNotNull() & selling.isNull())
                  | (F.col("original_price").isNotNull() & original.isNull()))
    shown = F.coalesce(in_selection(rating=lenient_number(F.col("rating"))), F.lit(False))
    counters = {
        "listings": F.col("n"),
        "unreadable_prices": F.when(unreadable, F.col("n")),
        "dropped_without_selling_price": F.when(selling.isNull(), F.col("n")),
        "hidden_by_default_filter": F.when(selling.isNotNull() & ~shown, F.col("n")),
        "repeated_listings": F.col("n") - 1,
    }
    totals = groups.agg(*[F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name) for name, value in counters.items()])
    return totals.unpivot([], list(counters), "metric", "value")


def cheapest_offers(prepared: DataFrame) -> DataFrame:
    """Each phone's cheapest listing, its highest price and its number of listings.

    Listings offer the same phone if brand, model, memory and storage agree apart from case and
    surrounding spaces. Listings without brand, model or a positive price are left out.
    """
    offers = prepared.filter(F.col("brand").isNotNull() & F.col("model").isNotNull() & (F.col("selling_price") > 0))
    shown = ["brand", "model", "color", "memory", "storage"]
    phone = [F.lower(strip_ws(F.col(c))).alias(f"_{c}") for c in ("brand", "model", "memory", "storage")]
    return (offers.groupBy(*phone)
            .agg(F.min(F.struct("selling_price", "row_ord", *shown)).alias("cheapest"),
                 F.max("selling_price").alias("highest_price"), F.count(F.lit(1)).alias("listings"))
            .select("cheapest.row_ord", *[f"cheapest.{c}" for c in shown], "cheapest.selling_price", "highest_price", "listings"))


def _price_effects(spark: SparkSession, offers: DataFrame) -> tuple[float, float, dict[str, DataFrame]]:
    """Constant, rating slope and label effects of the least-squares fit of the log price.

    Spark sums the listings per combination of labels; the equations of the fit need only these sums.
    There is one unknown per distinct label, so the driver solves a system of that size, however many
    listings there are.
    """
    y, r = F.log("selling_price"), F.col("rating")
    sums = offers.groupBy(*LABELS).agg(F.count(F.lit(1)).alias("n"), F.sum(r).alias("r"), F.sum(r * r).alias("rr"),
                                       F.sum(y).alias("y"), F.sum(r * y).alias("ry")).toPandas()
    codes, levels, size = [], {}, 2  # the first two unknowns are the constant and the slope
    for label in LABELS:
        code, level = sums[label].factorize()
        codes.append(code + size)
        levels[label] = (level, size)
        size += len(level)
    matrix, right = np.zeros((size, size)), np.zeros(size)
    constant = np.zeros(len(sums), dtype=int)
    groups = [constant, *codes]
    for a in groups:
        np.add.at(right, a, sums["y"])
        np.add.at(matrix, (a, constant + 1), sums["r"])
        np.add.at(matrix, (constant + 1, a), sums["r"])
        for b in groups:
            np.add.at(matrix, (a, b), sums["n"])
    matrix[1, 1], right[1] = sums["rr"].sum(), sums["ry"].sum()
    solution = np.linalg.lstsq(matrix, right, rcond=1e-12)[0]
    effects = {label: spark.createDataFrame([(str(v), float(solution[start + i])) for i, v in enumerate(level)],
                                            f"{label} string, {label}_effect double")
               for label, (level, start) in levels.items()}
    return float(solution[0]), float(solution[1]), effects


def listing_expected_price(filtered: DataFrame) -> DataFrame:
    """What each listing should cost by its brand, memory, storage and rating, and its price relative to that.

    The log price is modelled as a constant plus one effect per label plus a slope times the rating,
    fitted by least squares to all listings with a positive price. ``price_ratio`` below 1 is a cheap offer.
    """
    offers = filtered.filter(F.col("selling_price") > 0).select("row_ord", "model", *LABELS, "selling_price", "rating")
    constant, slope, effects = _price_effects(filtered.sparkSession, offers)
    estimate = F.lit(constant) + F.lit(slope) * F.col("rating")
    for label in LABELS:
        offers = offers.join(effects[label], label)
        estimate = estimate + F.col(f"{label}_effect")
    priced = offers.withColumn("expected_price", F.exp(estimate))
    return priced.select("row_ord", "brand", "model", "selling_price", "expected_price",
                         (F.col("selling_price") / F.col("expected_price")).alias("price_ratio"))


# Reference statements in DuckDB SQL over the view ``listings``.
LISTING_QUALITY_REPORT_SQL = r"""
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(trim(selling_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 1 END AS s,
         CASE WHEN regexp_full_match(trim(original_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 1 END AS o,
         CASE WHEN regexp_full_match(trim(rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(rating) AS DOUBLE) END AS r,
         row_number() OVER (PARTITION BY brand, model, color, memory, storage, rating, selling_price, original_price
                            ORDER BY row_ord) AS copy
  FROM listings)
SELECT 'listings' AS metric, count(*) AS value FROM t
UNION ALL SELECT 'unreadable_prices', count(*) FROM t WHERE (selling_price IS NOT NULL AND s IS NULL) OR (original_price IS NOT NULL AND o IS NULL)
UNION ALL SELECT 'dropped_without_selling_price', count(*) FROM t WHERE s IS NULL
UNION ALL SELECT 'hidden_by_default_filter', count(*) FROM t
  WHERE s = 1 AND (brand IS NULL OR memory IS NULL OR storage IS NULL OR r IS NULL OR r < 0)
UNION ALL SELECT 'repeated_listings', count(*) FROM t WHERE copy > 1
"""
CHEAPEST_OFFERS_SQL = LISTINGS_SQL.rstrip().rstrip(",") + r"""
, offers AS (
  SELECT *, lower(regexp_replace(brand, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS b, lower(regexp_replace(model, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS m,
         lower(regexp_replace(memory, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS r, lower(regexp_replace(storage, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS s
  FROM prepared WHERE brand IS NOT NULL AND model IS NOT NULL AND selling_price > 0)
SELECT row_ord, brand, model, color, memory, storage, selling_price, max(selling_price) OVER phone AS highest_price, count(*) OVER phone AS listings
FROM offers WINDOW phone AS (PARTITION BY b, m, r, s)
QUALIFY row_number() OVER (PARTITION BY b, m, r, s ORDER BY selling_price, row_ord) = 1
"""
