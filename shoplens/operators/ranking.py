"""Exact global ranks and quartile scores without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Here the rows are
sorted with a range-partitioned ``orderBy`` (many tasks), each row records its position inside its
sorted partition, and the sorted result is checkpointed so every later use sees the same
partitions. A table with one row per partition (bounded by the partition count) gives each
partition's starting offset; rank = offset + position + 1.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import cut_lineage

_POS_BITS = 33  # monotonically_increasing_id: partition index above bit 33, row index below


def global_rank(df: DataFrame, order_by: Sequence[Column], rank_col: str = "rank",
                total_col: str | None = None) -> DataFrame:
    """Add a unique, gap-free rank 1..n following ``order_by`` (which must be a total order).

    With ``total_col`` the number of rows n is added as well.
    """
    # The range partitioner samples its input before the shuffle reads it; keep the input so the
    # plan above it runs once.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sorted_rows = cut_lineage(source.orderBy(*order_by).withColumn("_pos", F.monotonically_increasing_id()))
    finally:
        source.unpersist()
    part = F.shiftright(F.col("_pos"), _POS_BITS)
    sizes = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: the running sum needs no partitioning.
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_start"),
        F.sum("_rows").over(Window.partitionBy(F.lit(1))).alias("_total"),
    )
    ranked = sorted_rows.join(F.broadcast(offsets), part == offsets["_part"])
    local = F.col("_pos").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    out = ranked.withColumn(rank_col, (F.col("_start") + local + F.lit(1)).cast("bigint"))
    if total_col:
        out = out.withColumn(total_col, F.col("_total").cast("bigint"))
    return out.drop("_pos", "_part", "_start", "_total")


def quantile_cut_score(rank: Column, n: Column) -> Column:
    """Score 1-4 by cutting ranks 1..n at the quartiles (right-closed edges 1 + k(n-1)/4).

    Rank r scores max(1, floor((4(r-1) + n - 2) / (n - 1))); a single row scores 1.
    Ranks 1..6 of 6 score 1 1 2 3 4 4 (equal tiles would give 1 1 2 2 3 4).
    """
    score = F.greatest(F.lit(1), F.floor((F.lit(4) * (rank - 1) + n - 2) / (n - 1)))
    return F.when(n <= 1, F.lit(1)).otherwise(score).cast("int")


def ntile_score(rank: Column, n: Column, tiles: int = 4) -> Column:
    """Equal-count tile 1..tiles of rank r among n, as SQL ``NTILE``: the first n % tiles tiles get one more row."""
    size = F.floor(n / tiles)
    extra = F.pmod(n, F.lit(tiles))
    big_rows = extra * (size + 1)
    in_big = rank <= big_rows
    tile = F.when(in_big, F.floor((rank - 1) / (size + 1)) + 1).otherwise(
        extra + F.floor((rank - 1 - big_rows) / F.greatest(size, F.lit(1))) + 1)
    return tile.cast("int")


def add_scores(df: DataFrame, keys: dict[str, Column], id_col: str, score: Callable[[Column, Column], Column]) -> DataFrame:
    """Add an integer column per entry of ``keys``: ``score`` (rank, row count) of the row's rank by that key.

    Ranks follow the key ascending, ties ``id_col``, which must be unique; keys are numbers and never null. The keys
    of all metrics are ranked in one narrow sort. A score changes at a few ranks only, so the rows at these
    ranks are looked up, and every row is scored by comparing it with them. ``df`` is read twice.
    """
    value = {name: key.cast("decimal(38,2)") for name, key in keys.items()}
    metrics = F.array(*[F.struct(F.lit(i).alias("metric"), v.alias("value")) for i, v in enumerate(value.values())])
    ranked = global_rank(df.select(F.inline(metrics), id_col), [F.asc("metric"), F.asc("value"), F.asc(id_col)], "_rank", total_col="_n")
    n = (F.col("_n") / len(keys)).cast("long")
    rank = F.col("_rank") - F.col("metric") * n
    changes = (ranked.where((rank == 1) | (score(rank, n) > score(rank - 1, n)))
               .select("metric", "value", F.col(id_col).alias("id"), score(rank, n).alias("score"))
               .collect())  # at most one row per metric and score
    out = {}
    for i, (name, v) in enumerate(value.items()):
        reached = [F.when((v > c.value) | ((v == c.value) & (F.col(id_col) >= c.id)), c.score) for c in changes if c.metric == i]
        out[name] = F.greatest(*reached, F.lit(None), F.lit(None)).cast("int")
    return df.select("*", *[column.alias(name) for name, column in out.items()])
