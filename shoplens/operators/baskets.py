"""Sales of orders that span several lines, and products bought in the same order.

Both jobs work on line-level data: one row per order line, with an order's key repeated on each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import month_label
from shoplens.session import cut_lineage

LINES_PER_TASK, PAIRS_PER_TASK = 1_000_000, 500_000  # more tasks for more rows, so that none needs more memory


def order_line_monthly_sales(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue, distinct orders, lines and revenue per order of each month of ``o_orderdate``.

    A line is worth its price less its discount; lines without either, or without an order, are left
    out. Undated orders form the null month. Lines are summed per order before the join, so an order
    is counted once without a distinct count, and the join meets one row per order.
    """
    amount = F.col("l_extendedprice") * (F.lit(1.0) - F.col("l_discount"))
    per_order = (lines.select("l_orderkey", amount.alias("amount")).filter(F.col("amount").isNotNull())
                 .groupBy("l_orderkey").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("lines")))
    dated = orders.select(F.col("o_orderkey").alias("l_orderkey"),
                          month_label(F.col("o_orderdate").cast("date")).alias("month"))
    months = per_order.join(dated, "l_orderkey").groupBy("month").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"))
    return (months.select("month", "revenue", "orders", "lines", (F.col("revenue") / F.col("orders")).alias("revenue_per_order"))
            .orderBy(F.asc_nulls_last("month")))


def products_bought_together(lines: DataFrame, n: int = 5) -> DataFrame:
    """For each part, the ``n`` others that share the most orders with it, ties by the other's key.

    ``confidence`` is the share of the part's orders that hold the other one too. A part repeated
    within an order counts once. Each pair is counted in one direction and mirrored afterwards.
    """
    bought = lines.select("l_orderkey", "l_partkey").dropna().repartition(lines.count() // LINES_PER_TASK + 1, "l_orderkey")
    baskets = cut_lineage(bought.groupBy("l_orderkey").agg(F.array_sort(F.collect_set("l_partkey")).alias("parts")).select("parts"))
    sold = baskets.select(F.explode("parts").alias("part_key")).groupBy("part_key").agg(F.count(F.lit(1)).alias("part_baskets"))
    size = F.size("parts").cast("double")
    tasks = int((baskets.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0) // PAIRS_PER_TASK) + 1
    later = F.slice("parts", F.col("place") + 2, F.size("parts"))
    pairs = (baskets.select("parts", F.posexplode("parts").alias("place", "low")).select("low", F.explode(later).alias("high"))
             .repartition(tasks, "low", "high")
             .groupBy("low", "high").agg(F.count(F.lit(1)).alias("baskets")))
    both = F.array(F.struct(F.col("low").alias("part_key"), F.col("high").alias("other_part_key")),
                   F.struct(F.col("high").alias("part_key"), F.col("low").alias("other_part_key")))
    mirrored = pairs.select("baskets", F.explode(both).alias("pair")).select("pair.*", "baskets").repartition(tasks, "part_key")
    best = Window.partitionBy("part_key").orderBy(F.desc("baskets"), F.asc("other_part_key"))
    top = mirrored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
    return top.join(sold, "part_key").select(
        "part_key", "rank", "other_part_key", "baskets", (F.col("baskets") / F.col("part_baskets")).alias("confidence"))


# Reference statements in DuckDB SQL over the tables lineitem and orders.
ORDER_LINE_MONTHLY_SALES_SQL = """
SELECT strftime(o.o_orderdate, '%Y-%m') AS month, sum(l_extendedprice * (1 - l_discount)) AS revenue,
       count(DISTINCT l_orderkey) AS orders, count(*) AS lines,
       sum(l_extendedprice * (1 - l_discount)) / count(DISTINCT l_orderkey) AS revenue_per_order
FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey
WHERE l_extendedprice IS NOT NULL AND l_discount IS NOT NULL GROUP BY 1
"""
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL),
sizes AS (SELECT p, count(*) AS n FROM b GROUP BY 1),
pairs AS (SELECT x.p, y.p AS q, count(*) AS n FROM b x JOIN b y ON x.o = y.o AND x.p <> y.p GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY n DESC, q) AS r FROM pairs)
SELECT ranked.p AS part_key, CAST(r AS INT) AS rank, q AS other_part_key, ranked.n AS baskets, ranked.n / sizes.n AS confidence
FROM ranked JOIN sizes USING (p) WHERE r <= 5
"""
