"""Row-level lookups into tables with one row per key, safe against hot keys.

A lookup join shuffles the fact rows by the key, so a key holding a large share of them (one
wholesale customer, a best-selling product) would land in a single task. Here the keys with more than
T fact rows (``shoplens.skew.hotKeyRows``) are found first with a partial aggregate of the key column. A
hot key with n rows is split into ceil(n / T) salts: its fact rows pick a salt from a hash of their own
values, and its single lookup row is copied once per salt. The join then runs on (key, salt), so no task
receives more than about T rows of one key, however large the table is. There are at most rows / T hot
keys, so their list is broadcast: the fact rows are shuffled once per lookup, not once more to find their salts.

Where only the existence of a key matters, ``unknown_keys`` finds the keys without a lookup row first. They are mostly few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import fresh_path

HOT_KEY_ROWS_CONF = "shoplens.skew.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 2_000_000


def hot_key_rows(spark: SparkSession) -> int:
    """Rows per key above which a key is split (session setting ``shoplens.skew.hotKeyRows``)."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def hot_keys(fact: DataFrame, key: str, hot_rows: int | None = None) -> DataFrame:
    """Keys of ``fact`` holding more than T rows, with the number of salts each is split into.

    Only the key column is read. Counting on a table that holds at least the rows to be joined
    (such as the raw table they are cleaned from) is just as good: splitting is correct for any
    number of salts.
    """
    if hot_rows is None:
        hot_rows = hot_key_rows(fact.sparkSession)
    counts = fact.select(key).filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.filter(F.col("_n") > hot_rows)
            .select(key, F.ceil(F.col("_n") / F.lit(float(hot_rows))).cast("int").alias("_splits")))


def lookup_join(fact: DataFrame, lookup: DataFrame, key: str, how: str = "inner",
                spread: Sequence[str] | None = None, hot_rows: int | None = None,
                hot: DataFrame | None = None, keys_in: DataFrame | None = None) -> DataFrame:
    """Join ``fact`` to ``lookup`` (at most one row per key) on ``key``, splitting hot keys.

    ``how`` is ``inner``, ``left`` or ``left_semi``. ``spread`` names the fact columns hashed to
    choose a salt (default: all of them; a unique column such as ``row_ord`` spreads best).
    ``hot`` may pass keys already found by :func:`hot_keys`, e.g. counted on the raw table.

    A ``left_semi`` join may pass ``keys_in``, a stored table with at least the keys of ``fact``. The unknown keys are then
    looked for in it at once and their rows dropped, which needs no salts (see :func:`unknown_keys`).
    """
    if how == "left_semi" and keys_in is not None:
        return fact.filter(F.col(key).isNotNull()).join(unknown_keys(keys_in, lookup, key), key, "left_anti")
    if hot is None:
        hot = hot_keys(fact, key, hot_rows)
    hot = F.broadcast(hot)
    spread_cols = [F.col(c) for c in (spread or fact.columns)]
    salted_fact = (fact.join(hot, key, "left")
                   .withColumn("_salt", F.when(F.col("_splits").isNull(), F.lit(0))
                               .otherwise(F.pmod(F.xxhash64(*spread_cols), F.col("_splits").cast("long")))
                               .cast("int"))
                   .drop("_splits"))
    copies = F.sequence(F.lit(0), F.coalesce(F.col("_splits"), F.lit(1)) - F.lit(1))
    salted_lookup = (lookup.join(hot, key, "left")
                     .withColumn("_salt", F.explode(copies)).drop("_splits"))
    if how == "left_semi":
        salted_lookup = salted_lookup.select(key, "_salt")
    return salted_fact.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def unknown_keys(fact: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """The distinct keys of ``fact``, nulls aside, that ``lookup`` lacks.

    They are stored at once, so that Spark knows how few they are: a join of whole fact rows with them then shuffles no fact
    rows. If they are too many to broadcast, it is an ordinary shuffled join.
    """
    keys = fact.select(key).filter(F.col(key).isNotNull()).distinct().join(lookup.select(key), key, "left_anti")
    path = fresh_path(fact.sparkSession, f"unknown-{key}")
    keys.write.parquet(path)
    return fact.sparkSession.read.schema(keys.schema).parquet(path)


def flag_known(rows: DataFrame, unknown: DataFrame, key: str, flag: str) -> DataFrame:
    """``rows`` plus a boolean ``flag``: whether ``key`` is neither null nor among the ``unknown`` ones."""
    joined = rows.join(unknown.select(key, F.lit(False).alias(flag)), key, "left")
    return joined.withColumn(flag, F.col(key).isNotNull() & F.col(flag).isNull())
