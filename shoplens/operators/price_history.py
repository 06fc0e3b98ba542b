"""Orders charged at a price that the catalogue no longer has.

The export repeats a product's row when its price changes, so the rows of one product, in export order, are its
price history. They carry no dates; an order is recognised by its amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numbers import cents, round_half_even, strict_number
from shoplens.operators.joins import lookup_join


def price_history(raw_products: DataFrame) -> DataFrame:
    """Per product with a price: the ``current`` price (last in the export) and the different ``earlier`` ones, as exact decimals."""
    price = cents(round_half_even(strict_number(F.col("unit_price"), "unit_price"), 2))
    priced = raw_products.select("product_id", "row_ord", price.alias("price")).filter(F.col("price").isNotNull())
    return (priced.groupBy("product_id").agg(F.max_by("price", "row_ord").alias("current"), F.collect_set("price").alias("prices"))
            .select("product_id", "current", F.array_except("prices", F.array("current")).alias("earlier")))


def late_price_changes(orders: DataFrame, raw_products: DataFrame, hot_products: DataFrame | None = None) -> DataFrame:
    """Cleaned orders whose amount is the quantity times an earlier price and not times the current one.

    ``undercharged`` is what the current price would have brought in addition, negative where the price fell. Orders that
    match no price, such as promotions and refunds, are left out. Dates play no part, so undated orders count.
    """
    changed = price_history(raw_products).filter(F.size("earlier") > 0)
    amount, quantity = cents(F.col("total_amount")), F.col("quantity")
    priced = lookup_join(orders, changed, "product_id", spread=["order_id"], hot=hot_products)
    return (priced.withColumn("charged", F.get(F.filter("earlier", lambda price: price * quantity == amount), F.lit(0)))
            .filter(F.col("charged").isNotNull() & (F.col("current") * quantity != amount))
            .select("order_id", "product_id", "order_date", "quantity", "total_amount", F.col("charged").cast("double").alias("charged_price"),
                    F.col("current").cast("double").alias("current_price"),
                    (F.col("current") * quantity - amount).cast("double").alias("undercharged")))


# Reference statement in DuckDB SQL, continuing cleaning.CLEANED_TABLES_SQL.
LATE_PRICE_CHANGES_SQL = r"""
, history AS (
  SELECT product_id, row_ord, CAST(round_even(CAST(trim(unit_price) AS DOUBLE) * 100, 0) AS BIGINT) AS price
  FROM raw_products WHERE unit_price IS NOT NULL),
current_price AS (SELECT product_id, arg_max(price, row_ord) AS now FROM history GROUP BY 1),
charged AS (
  SELECT o.*, now, CAST(round(total_amount * 100) AS BIGINT) AS amount FROM cleaned_orders o JOIN current_price USING (product_id))
SELECT DISTINCT order_id, product_id, order_date, quantity, total_amount, price / 100.0::DOUBLE AS charged_price, now / 100.0::DOUBLE AS current_price,
       (quantity * now - amount) / 100.0::DOUBLE AS undercharged
FROM charged JOIN history USING (product_id)
WHERE quantity * price = amount AND quantity * now <> amount
"""
