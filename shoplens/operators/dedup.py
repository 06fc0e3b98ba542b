"""Keep-first deduplication by an explicit ordering column.

"First" means the lowest value of a unique ordering column (``row_ord``, the row's position in
the export). ``dropDuplicates`` would keep an arbitrary copy, and a window partitioned by the key
would put every copy of a hot key into one task. Instead the first position per key comes from a
hash aggregate of two narrow columns (map-side partial aggregation collapses hot keys), and rows
are matched back on the unique position, which spreads evenly over the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_positions(df: DataFrame, keys: Sequence[str], order_col: str = "row_ord") -> DataFrame:
    """One row per key value: the lowest ``order_col`` (named ``order_col``)."""
    return df.groupBy(*keys).agg(F.min(order_col).alias(order_col)).select(order_col)


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str = "row_ord") -> DataFrame:
    """Rows of ``df`` that come first for their key. ``order_col`` must be unique."""
    return df.join(first_positions(df, keys, order_col), order_col, "left_semi")


def first_rows(df: DataFrame, key: str, order_col: str = "row_ord") -> DataFrame:
    """As ``keep_first`` for one key that rarely repeats: whole rows are shuffled and sorted once, by the key, so ``df`` is read once."""
    return flag_first_rows(df, key, order_col).filter("is_first").drop("is_first")


def flag_first_rows(df: DataFrame, key: str, order_col: str = "row_ord", flag: str = "is_first") -> DataFrame:
    """As ``flag_first`` for one key that rarely repeats, with the single shuffle of ``first_rows``."""
    return df.withColumn(flag, F.col(order_col) == F.min(order_col).over(Window.partitionBy(key)))


def flag_first(df: DataFrame, keys: Sequence[str], order_col: str = "row_ord",
               flag: str = "is_first") -> DataFrame:
    """All rows of ``df`` plus a boolean ``flag``: true for the first row of its key."""
    firsts = first_positions(df, keys, order_col).withColumn(flag, F.lit(True))
    return (df.join(firsts, order_col, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))
