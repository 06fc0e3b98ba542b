"""Orders that the cleaning lost although some copy of them can be used."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import strip_ws
from shoplens.operators.cleaning import ORDER_COLUMNS, has_quantity_and_amount, tag_orders, typed_orders
from shoplens.operators.joins import lookup_join
from shoplens.session import cut_lineage


def loose_id(col: F.Column) -> F.Column:
    """An id without surrounding whitespace and with A-Z in lower case."""
    return F.translate(strip_ws(col), string.ascii_uppercase, string.ascii_lowercase)


def match_ids(rows: DataFrame, catalogue: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``key`` replaced by the catalogue's id; rows without one are dropped.

    An equal id counts first, else the lowest id that is equal apart from case and surrounding spaces.
    ``id_repaired`` stays true, or becomes true where the id changed.
    """
    exact = catalogue.select(key).dropna().distinct().withColumn("_exact", F.col(key))
    loose = exact.groupBy(loose_id(F.col(key)).alias("_loose")).agg(F.min(key).alias("_lowest"))
    found = lookup_join(rows.withColumn("_loose", loose_id(F.col(key))), exact, key, "left", spread=["row_ord"])
    found = lookup_join(found, loose, "_loose", "inner", spread=["row_ord"])
    matched = F.coalesce("_exact", "_lowest")
    return (found.withColumn("id_repaired", F.col("id_repaired") | (matched != F.col(key)))
            .withColumn(key, matched).drop("_exact", "_lowest", "_loose"))


def recover_rejected_orders(raw: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row for each order id that is missing from the cleaned orders but has a usable raw row.

    A row is usable if it has a positive quantity and an amount, and its customer and product ids match
    the catalogue apart from case and surrounding spaces. The earliest usable row is taken.
    ``later_copy`` tells that it isn't the order's first row, ``id_repaired`` that an id was changed.
    """
    # Kept, the rows are tagged once for both sides of the comparison.
    tagged = cut_lineage(tag_orders(raw, customers, products).select("row_ord", *ORDER_COLUMNS, "reject_reason"))
    accepted = tagged.filter(F.col("reject_reason").isNull()).select("order_id")
    lost = (tagged.join(accepted, "order_id", "left_anti").filter(has_quantity_and_amount())
            .select("row_ord", "order_id", "customer_id", "order_date", "product_id", "quantity", "total_amount",
                    (F.col("reject_reason") == "duplicate").alias("later_copy"), F.lit(False).alias("id_repaired")))
    # Few rows are left here; kept, they are looked up without tagging all orders again.
    with_customer = cut_lineage(match_ids(cut_lineage(lost), customers, "customer_id"))
    usable = match_ids(with_customer, products, "product_id")
    rest = [c for c in usable.columns if c not in ("row_ord", "order_id")]
    first = usable.groupBy("order_id").agg(F.min_by(F.struct(*rest), "row_ord").alias("row")).select("order_id", "row.*")
    return typed_orders(first, keep=["later_copy", "id_repaired"])


# Reference statement in DuckDB SQL, continuing cleaning.CLEANED_TABLES_SQL.
RECOVER_REJECTED_ORDERS_SQL = r"""
, folded_customers AS (SELECT customer_id AS id, lower(trim(customer_id, E' \t\n\r ')) AS k FROM clean_customers),
folded_products AS (SELECT product_id AS id, lower(trim(product_id, E' \t\n\r ')) AS k FROM clean_products),
lost AS (
  SELECT o.*, lower(trim(o.customer_id, E' \t\n\r ')) AS ck, lower(trim(o.product_id, E' \t\n\r ')) AS pk,
         o.row_ord <> min(o.row_ord) OVER (PARTITION BY o.order_id) AS later_copy
  FROM raw_orders o WHERE o.order_id NOT IN (SELECT order_id FROM cleaned_orders)
),
usable AS (
  SELECT l.*, coalesce((SELECT min(id) FROM folded_customers c WHERE c.id = l.customer_id),
                       (SELECT min(id) FROM folded_customers c WHERE c.k = l.ck)) AS c_id,
         coalesce((SELECT min(id) FROM folded_products p WHERE p.id = l.product_id),
                  (SELECT min(id) FROM folded_products p WHERE p.k = l.pk)) AS p_id
  FROM lost l WHERE quantity > 0 AND total_amount IS NOT NULL
)
SELECT order_id, c_id AS customer_id, CAST(substring(order_date, 1, 10) AS DATE) AS order_date, p_id AS product_id, quantity,
       round_even(total_amount * 100, 0) / 100 AS total_amount, later_copy, c_id <> customer_id OR p_id <> product_id AS id_repaired
FROM usable WHERE c_id IS NOT NULL AND p_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ord) = 1
"""
