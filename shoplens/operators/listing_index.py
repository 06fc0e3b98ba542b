"""Stored tables from which the listings dashboard answers without reading the listings again.

``listing_totals`` holds the sums behind the headline figures for every choice of brand, memory and storage.
The search index holds the listings by word, with the list of different words. A misspelt search is compared with
that short list; only the listings of the words found are then read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.numbers import round_half_even
from shoplens.operators.listings import LISTINGS_SQL

FACETS = ["brand", "memory", "storage"]
PUSHED_WORDS = 1_000  # words found up to which they are looked up by value, so that the scan skips other parts of the index


def _exact_sum(column: str) -> Column:
    return F.coalesce(F.sum(F.col(column).cast("decimal(30,6)")).cast("double"), F.lit(0.0)).alias(f"{column.replace('selling_', '')}_sum")


def listing_totals(filtered: DataFrame) -> DataFrame:
    """Sums for every combination of brand, memory and storage label that occurs; a null label stands for all of them."""
    return filtered.cube(*FACETS).agg(
        F.count(F.lit(1)).alias("listings"), _exact_sum("selling_price"), _exact_sum("rating"), _exact_sum("discount_pct"),
        F.count("discount_pct").alias("discount_pct_listings"))


def selection_kpis(totals: DataFrame, brands: Sequence[str] | None = None, memory: Sequence[str] | None = None,
                   storage: Sequence[str] | None = None) -> DataFrame:
    """The dashboard's headline figures for any choice of labels, from the stored totals alone; None stands for all labels."""
    rows = totals.filter(F.col("brand").isNotNull() if brands is None else F.col("brand").isin(list(brands)))
    for facet, chosen in (("memory", memory), ("storage", storage)):
        rows = rows.filter(F.col(facet).isNull() if chosen is None else F.col(facet).isin(list(chosen)))
    sums = rows.agg(F.coalesce(F.sum("listings"), F.lit(0)).alias("listings"), F.count_distinct("brand").alias("brands"),
                    *(F.sum(F.col(c).cast("decimal(30,6)")).cast("double").alias(c) for c in ("price_sum", "rating_sum", "discount_pct_sum")),
                    F.sum("discount_pct_listings").alias("with_discount"))
    mean = lambda total, n, places: round_half_even(F.try_divide(F.col(total), F.col(n)), places)
    return sums.select("listings", "brands", mean("price_sum", "listings", 0).alias("avg_price"), mean("rating_sum", "listings", 2).alias("avg_rating"),
                       mean("discount_pct_sum", "with_discount", 1).alias("avg_discount_pct"))


def words_of(text: Column) -> Column:
    """The different words of a text: unbroken runs of letters and digits in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1)))


def save_search_index(listings: DataFrame, path: str) -> None:
    """Write the search index of ``listings`` (``row_ord``, ``brand``, ``model``, ``selling_price``) below ``path``."""
    rows = listings.select("row_ord", "brand", "model", "selling_price")
    rows.write.mode("overwrite").parquet(f"{path}/listings")
    by_word = rows.select(F.explode(words_of(F.concat_ws(" ", "brand", "model"))).alias("word"), "*")
    # Sorted by word, and by row within frequent words, which so spread over several files.
    by_word.repartitionByRange("word", "row_ord").sortWithinPartitions("word").write.mode("overwrite").parquet(f"{path}/by_word")
    spark = listings.sparkSession
    spark.read.parquet(f"{path}/by_word").select("word").distinct().write.mode("overwrite").parquet(f"{path}/words")


def allowed_typos(word: str) -> int:
    """Characters that may be missing, added or replaced: none in words of up to 3, one up to 5, else two."""
    return 0 if len(word) <= 3 else 1 if len(word) <= 5 else 2


def search_with_typos(spark: SparkSession, path: str, search: str) -> DataFrame:
    """Listings with a word close enough to every word of ``search``, and the sum of the least differences as ``typos``.

    Case, punctuation, order and repeats of words don't matter. A search without words finds every listing.
    """
    words = spark.range(1).select(words_of(F.lit(search))).first()[0]
    columns = ["row_ord", "brand", "model", "selling_price"]
    if not words:
        return spark.read.parquet(f"{path}/listings").select(*columns, F.lit(0).alias("typos"))
    near = F.array(*(F.struct(F.lit(i).alias("nth"), F.levenshtein("word", F.lit(w), allowed_typos(w)).alias("typos")) for i, w in enumerate(words)))
    found = (spark.read.parquet(f"{path}/words").select("word", F.explode(near).alias("near"))
             .select("word", "near.nth", "near.typos").filter(F.col("typos") >= 0))
    by_word = spark.read.parquet(f"{path}/by_word")
    few = [r.word for r in found.select("word").distinct().limit(PUSHED_WORDS + 1).collect()]
    if len(few) <= PUSHED_WORDS:
        by_word = by_word.filter(F.col("word").isin(few))
    nearest = by_word.join(found, "word").groupBy(*columns, "nth").agg(F.min("typos").alias("typos"))
    return (nearest.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"), F.sum("typos").cast("int").alias("typos"))
            .filter(F.col("n") == len(words)).drop("n"))


# Reference statements in DuckDB SQL over the view ``listings``.
LISTING_TOTALS_SQL = LISTINGS_SQL + """
SELECT brand, memory, storage, count(*) AS listings, sum(selling_price) AS price_sum, CAST(sum(CAST(rating AS DECIMAL(18,6))) AS DOUBLE) AS rating_sum,
       CAST(coalesce(sum(CAST(discount_pct AS DECIMAL(18,6))), 0) AS DOUBLE) AS discount_pct_sum, count(discount_pct) AS discount_pct_listings
FROM filtered GROUP BY CUBE (brand, memory, storage)
"""
SEARCH_WITH_TYPOS_SQL = LISTINGS_SQL + r"""
, words AS (
  SELECT row_ord, brand, model, selling_price, unnest(regexp_extract_all(lower(concat_ws(' ', brand, model)), '[\p{L}\p{Nd}]+')) AS word FROM filtered),
nearest AS (
  SELECT row_ord, brand, model, selling_price, min(levenshtein(word, 'zefyra')) AS a, min(levenshtein(word, 'pro')) AS b FROM words GROUP BY row_ord, brand, model, selling_price)
SELECT row_ord, brand, model, selling_price, CAST(a + b AS INT) AS typos FROM nearest WHERE a <= 2 AND b = 0
"""
