"""Seeded synthetic raw orders and defect injection.

Every draw is a hash of (seed, purpose, row number), so the same inputs and parameters give the
same rows on any cluster layout (``rand()`` would depend on partitioning). Picking exactly k
rows is a top-k by hash (``TakeOrderedAndProject``): only k rows ever leave a task, and the
k-row result is broadcast back, so the broadcast is bounded by the parameter, not the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.draws import draw_int, draw_order, format_id
from shoplens.functions.numbers import round_half_even
from shoplens.operators.ranking import global_rank

ORDER_START = "2023-01-01"
ORDER_DAYS = 730
MAX_QUANTITY = 5
RAW_ORDER_COLUMNS = ["row_ord", "order_id", "customer_id", "order_date", "product_id", "quantity", "total_amount"]


def _ordinals(df: DataFrame, key: str) -> DataFrame:
    """Each distinct key with a dense ordinal 0..k-1 in key order, and k."""
    ranked = global_rank(df.select(key).distinct(), [F.asc(key)], "_rank", total_col="_k")
    return ranked.select(key, (F.col("_rank") - 1).alias("_ord"), "_k")


def sample_rows(df: DataFrame, k: int, seed: int, salt: str, order_col: str = "row_ord") -> DataFrame:
    """Exactly min(k, rows) distinct rows, chosen by a seeded hash of ``order_col`` (which must be unique)."""
    return df.orderBy(draw_order(seed, salt, F.col(order_col)), F.col(order_col)).limit(k)


def inject_duplicates(df: DataFrame, k: int, seed: int, order_col: str = "row_ord") -> DataFrame:
    """Append unchanged copies of exactly k sampled rows, numbered after the last ``order_col``."""
    last = df.agg(F.max(order_col).alias("_last"))
    picked = sample_rows(df, k, seed, "copies", order_col)
    order = Window.partitionBy(F.lit(1)).orderBy(draw_order(seed, "copies", F.col(order_col)), F.col(order_col))
    copies = (picked.withColumn("_n", F.row_number().over(order))  # k rows
              .crossJoin(F.broadcast(last))
              .withColumn(order_col, F.col("_last") + F.col("_n")).drop("_n", "_last"))
    return df.unionByName(copies)


def inject_values(df: DataFrame, column: str, value: Any, k: int, seed: int,
                  order_col: str = "row_ord") -> DataFrame:
    """Overwrite ``column`` with ``value`` in exactly k rows chosen by a seeded hash."""
    picked = sample_rows(df.select(order_col), k, seed, f"inject:{column}", order_col).withColumn("_hit", F.lit(True))
    dtype = dict(df.dtypes)[column]
    replaced = F.when(F.col("_hit"), F.lit(value).cast(dtype)).otherwise(F.col(column))
    joined = df.join(F.broadcast(picked), order_col, "left")
    return joined.select(*[replaced.alias(c) if c == column else F.col(c) for c in df.columns])


def inject_defects(df: DataFrame, seed: int, copies: int = 40,
                   injections: Sequence[tuple[str, Any, int]] = (("quantity", -1, 20), ("total_amount", None, 25)),
                   order_col: str = "row_ord") -> DataFrame:
    """Append ``copies`` duplicate rows, then apply each (column, value, k) injection independently."""
    out = inject_duplicates(df, copies, seed, order_col)
    for i, (column, value, k) in enumerate(injections):
        out = inject_values(out, column, value, k, seed + 1000 * (i + 1), order_col)
    return out


def generate_orders(spark: SparkSession, customers: DataFrame, products: DataFrame, n: int = 6000,
                    seed: int = 42, copies: int = 40, bad_quantities: int = 20,
                    null_amounts: int = 25) -> DataFrame:
    """Synthetic raw orders over existing customers and products, with injected defects.

    Orders 1..n get ids ``O`` + at least 5 digits, a uniform customer and product (by dense
    ordinal), a date in 2023-01-01 + 0..729 days, quantity 1..5 and the amount quantity x unit
    price at 2 places. Then ``copies`` rows are duplicated, ``bad_quantities`` rows get quantity -1
    and ``null_amounts`` rows lose their amount.
    """
    cust = _ordinals(customers, "customer_id")
    prod = _ordinals(products, "product_id").join(
        products.select("product_id", "unit_price").dropDuplicates(["product_id"]), "product_id")
    c_count = cust.agg(F.max("_k").alias("_c"))
    p_count = prod.agg(F.max("_k").alias("_p"))
    num = F.col("id")
    base = (spark.range(1, n + 1).crossJoin(F.broadcast(c_count)).crossJoin(F.broadcast(p_count))
            .select(num.alias("num"),
                    draw_int(seed, "customer", num, F.col("_c")).alias("c_pick"),
                    draw_int(seed, "product", num, F.col("_p")).alias("p_pick"),
                    F.date_add(F.lit(ORDER_START).cast("date"), draw_int(seed, "date", num, ORDER_DAYS).cast("int"))
                    .alias("order_date"),
                    (draw_int(seed, "quantity", num, MAX_QUANTITY) + 1).alias("quantity")))
    joined = (base.join(cust.select(F.col("_ord").alias("c_pick"), "customer_id"), "c_pick")
              .join(prod.select(F.col("_ord").alias("p_pick"), "product_id", "unit_price"), "p_pick"))
    orders = joined.select(
        (F.col("num") - 1).alias("row_ord"), format_id("O", F.col("num"), 5).alias("order_id"),
        "customer_id", "order_date", "product_id", F.col("quantity").cast("bigint").alias("quantity"),
        round_half_even(F.col("quantity") * F.col("unit_price"), 2).alias("total_amount"))
    return inject_defects(orders, seed, copies,
                          [("quantity", -1, bad_quantities), ("total_amount", None, null_amounts)]
                          ).select(*RAW_ORDER_COLUMNS)
