"""Cleaning of the raw sales tables and the data-quality counters.

Every rule sees only the survivors of the rule before it. Order rows are tagged once with the
first rule that removes them (``reject_reason``); the cleaned table, the quarantine table and the
counters are all projections of that one tagged table, so nothing is rescanned per rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_iso_date
from shoplens.functions.numbers import round_half_even, strict_number
from shoplens.functions.text import strip_ws, title_case
from shoplens.operators.dedup import first_rows, flag_first, flag_first_rows, keep_first
from shoplens.operators.joins import flag_known, hot_keys, lookup_join, unknown_keys

CUSTOMER_COLUMNS = ["customer_id", "name", "region", "join_date"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "unit_price"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "product_id", "quantity", "total_amount"]

REJECT_REASONS = ["duplicate", "invalid_quantity", "missing_amount", "orphan"]
ORDER_COUNTERS = {
    "duplicate": "duplicate_orders_removed",
    "invalid_quantity": "invalid_quantity_rows_dropped",
    "missing_amount": "missing_amount_rows_dropped",
    "orphan": "orphaned_orders_dropped",
}


def fill_missing(df: DataFrame, column: str, value) -> DataFrame:
    """Replace nulls in ``column`` with ``value`` (count them with ``count_if(isnull)`` beforehand)."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def drop_missing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.dropna(subset=columns)


def drop_invalid_quantity(orders: DataFrame) -> DataFrame:
    """Drop order rows with quantity <= 0, or a null quantity next to an amount."""
    return orders.filter(~F.coalesce(_bad_quantity(), F.lit(False)))


def _customer_columns(df: DataFrame) -> DataFrame:
    # The fill precedes the strip, so blank text becomes "" and only null becomes "Unknown".
    return fill_missing(df, "region", "Unknown").select(
        "customer_id",
        strip_ws(F.col("name")).alias("name"),
        title_case(strip_ws(F.col("region"))).alias("region"),
        parse_iso_date(F.col("join_date"), "join_date", time_of_day=False).alias("join_date"),
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """One row per exact customer_id from its first row; region filled and title-cased; name stripped."""
    return _customer_columns(keep_first(raw, ["customer_id"]))


def clean_products(raw: DataFrame) -> DataFrame:
    """One row per exact product_id from its first row; category title-cased; price rounded half to even."""
    first = keep_first(raw, ["product_id"])
    return first.select(
        "product_id",
        strip_ws(F.col("product_name")).alias("product_name"),
        title_case(strip_ws(F.col("category"))).alias("category"),
        round_half_even(strict_number(F.col("unit_price"), "unit_price"), 2).alias("unit_price"),
    )


def _bad_quantity() -> F.Column:
    q, amount = F.col("quantity"), F.col("total_amount")
    # A null quantity with an amount cannot be typed; with a null amount it counts as missing amount.
    return (q <= 0) | (q.isNull() & amount.isNotNull())


def has_quantity_and_amount() -> F.Column:
    """Whether an order row passes the quantity and the amount rule."""
    return F.coalesce(~_bad_quantity(), F.lit(False)) & F.col("total_amount").isNotNull()


def tag_orders(raw: DataFrame, customers: DataFrame | None = None,
               products: DataFrame | None = None) -> DataFrame:
    """Raw order rows plus ``reject_reason``: the first cleaning rule that removes the row, else null.

    With cleaned ``customers`` and ``products`` the orphan rule is applied too (exact id equality,
    null never matches). Unknown ids are found first on the id columns alone, which is done at once.
    """
    tagged = flag_first_rows(raw, "order_id")
    reason = (F.when(~F.col("is_first"), F.lit("duplicate"))
              .when(_bad_quantity(), F.lit("invalid_quantity"))
              .when(F.col("total_amount").isNull(), F.lit("missing_amount")))
    if customers is None or products is None:
        return tagged.withColumn("reject_reason", reason).drop("is_first")
    for lookup, key, known in ((customers, "customer_id", "_cust_ok"), (products, "product_id", "_prod_ok")):
        tagged = flag_known(tagged, unknown_keys(raw, lookup, key), key, known)
    orphan = ~(F.col("_cust_ok") & F.col("_prod_ok"))
    return tagged.withColumn("reject_reason", reason.when(orphan, F.lit("orphan"))).select(*raw.columns, "reject_reason")


def typed_orders(kept: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Cleaned order columns of the surviving rows: date parsed, amount rounded half to even.

    Columns named in ``keep`` are carried along after the cleaned ones.
    """
    return kept.select(
        "order_id", "customer_id",
        parse_iso_date(F.col("order_date"), "order_date").alias("order_date"),
        "product_id", "quantity",
        round_half_even(F.col("total_amount"), 2).alias("total_amount"),
        *keep,
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """Keep-first dedup, then drop invalid quantities, then missing amounts; typed columns."""
    return typed_orders(first_rows(raw.select("row_ord", *ORDER_COLUMNS), "order_id").filter(has_quantity_and_amount()))


def drop_orphans(orders: DataFrame, customers: DataFrame, products: DataFrame,
                 hot_customers: DataFrame | None = None, hot_products: DataFrame | None = None,
                 ids_in: DataFrame | None = None) -> DataFrame:
    """Cleaned orders whose customer_id and product_id both exist (exact text equality).

    ``hot_customers`` / ``hot_products`` may pass hot ids counted elsewhere (e.g. on raw orders). With ``ids_in``, the raw
    orders, unknown ids are found there first, so that the orders need not be shuffled by either id.
    """
    known = lookup_join(orders, customers, "customer_id", "left_semi", spread=["order_id"], hot=hot_customers, keys_in=ids_in)
    known = lookup_join(known, products, "product_id", "left_semi", spread=["order_id"], hot=hot_products, keys_in=ids_in)
    return known.select(*ORDER_COLUMNS)


def cleaned_orders(raw_orders: DataFrame, customers: DataFrame, products: DataFrame, ids_first: bool = False) -> DataFrame:
    """The cleaned orders: clean_orders followed by drop_orphans, with hot ids counted on the raw key columns.

    With ``ids_first`` the unknown ids are found at once, on the raw key columns. For jobs that run the result right away.
    """
    if ids_first:
        return drop_orphans(clean_orders(raw_orders), customers, products, ids_in=raw_orders)
    return drop_orphans(clean_orders(raw_orders), customers, products,
                        hot_keys(raw_orders, "customer_id"), hot_keys(raw_orders, "product_id"))


def reject_orders(tagged: DataFrame) -> DataFrame:
    """Raw rows removed by cleaning, with all raw columns and the first rule that removed them."""
    return tagged.filter(F.col("reject_reason").isNotNull())


def customer_counters(raw: DataFrame) -> DataFrame:
    """duplicate_customers_removed and missing_regions_filled as (table_name, metric, value)."""
    flagged = flag_first(raw.select("row_ord", "customer_id", "region"), ["customer_id"])
    agg = flagged.agg(
        F.count_if(~F.col("is_first")).alias("duplicate_customers_removed"),
        F.count_if(F.col("is_first") & F.col("region").isNull()).alias("missing_regions_filled"),
    )
    return _long_counters(agg, "customers", ["duplicate_customers_removed", "missing_regions_filled"])


def product_counters(raw: DataFrame) -> DataFrame:
    """duplicate_products_removed as (table_name, metric, value)."""
    flagged = flag_first(raw.select("row_ord", "product_id"), ["product_id"])
    agg = flagged.agg(F.count_if(~F.col("is_first")).alias("duplicate_products_removed"))
    return _long_counters(agg, "products", ["duplicate_products_removed"])


def order_counters(tagged: DataFrame) -> DataFrame:
    """The four order counters from tagged order rows (zero when a rule removed nothing)."""
    agg = tagged.agg(*[F.count_if(F.col("reject_reason") == F.lit(reason)).alias(metric)
                       for reason, metric in ORDER_COUNTERS.items()])
    return _long_counters(agg, "orders", list(ORDER_COUNTERS.values()))


def _long_counters(one_row: DataFrame, table: str, metrics: list[str]) -> DataFrame:
    stacked = one_row.unpivot([], metrics, "metric", "value")
    return stacked.select(F.lit(table).alias("table_name"), "metric",
                          F.col("value").cast("bigint").alias("value"))


def quality_report(raw_customers: DataFrame, raw_products: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """The seven cleaning counters, each counted on the survivors of the rule before it."""
    customers = clean_customers(raw_customers)
    products = clean_products(raw_products)
    tagged = tag_orders(raw_orders, customers, products)
    return (customer_counters(raw_customers).unionByName(product_counters(raw_products))
            .unionByName(order_counters(tagged)))


# Reference statement of the cleaning rules in DuckDB SQL over the raw tables (views named
# raw_customers, raw_products, raw_orders). It is a WITH-clause prefix defining clean_customers,
# clean_products, order_tags, clean_orders (before orphan removal) and cleaned_orders (after);
# the reference queries of the other modules continue it. Tests compare the jobs with it.
CLEANED_TABLES_SQL = r"""
WITH
clean_customers AS (
  SELECT customer_id,
         regexp_replace(name, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS name,
         array_to_string(list_transform(
             regexp_extract_all(regexp_replace(coalesce(region, 'Unknown'),
                 '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\p{L}+|\P{L}+'),
             lambda p: CASE WHEN regexp_matches(p, '^\p{L}') THEN upper(substring(p, 1, 1)) || lower(substring(p, 2))
                       ELSE p END), '') AS region,
         CAST(join_date AS DATE) AS join_date
  FROM raw_customers
  WHERE row_ord IN (SELECT min(row_ord) FROM raw_customers GROUP BY customer_id)
),
clean_products AS (
  SELECT product_id,
         regexp_replace(product_name, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS product_name,
         CASE WHEN category IS NOT NULL THEN array_to_string(list_transform(
             regexp_extract_all(regexp_replace(category,
                 '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '\p{L}+|\P{L}+'),
             lambda p: CASE WHEN regexp_matches(p, '^\p{L}') THEN upper(substring(p, 1, 1)) || lower(substring(p, 2))
                       ELSE p END), '') END AS category,
         round_even(CAST(regexp_replace(unit_price,
             '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS DOUBLE) * 100, 0) / 100 AS unit_price
  FROM raw_products
  WHERE row_ord IN (SELECT min(row_ord) FROM raw_products GROUP BY product_id)
),
order_tags AS (
  SELECT o.*,
         CASE WHEN o.row_ord NOT IN (SELECT min(row_ord) FROM raw_orders GROUP BY order_id) THEN 'duplicate'
              WHEN o.quantity <= 0 OR (o.quantity IS NULL AND o.total_amount IS NOT NULL) THEN 'invalid_quantity'
              WHEN o.total_amount IS NULL THEN 'missing_amount'
              WHEN NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = o.customer_id)
                OR NOT EXISTS (SELECT 1 FROM clean_products p WHERE p.product_id = o.product_id) THEN 'orphan'
         END AS reject_reason,
         o.row_ord IN (SELECT min(row_ord) FROM raw_orders GROUP BY order_id)
           AND NOT (o.quantity <= 0 OR (o.quantity IS NULL AND o.total_amount IS NOT NULL))
           AND o.total_amount IS NOT NULL AS passes_rules
  FROM raw_orders o
),
clean_orders AS (
  SELECT order_id, customer_id, CAST(substring(order_date, 1, 10) AS DATE) AS order_date, product_id,
         quantity, round_even(total_amount * 100, 0) / 100 AS total_amount
  FROM order_tags WHERE passes_rules
),
cleaned_orders AS (
  SELECT order_id, customer_id, CAST(substring(order_date, 1, 10) AS DATE) AS order_date, product_id,
         quantity, round_even(total_amount * 100, 0) / 100 AS total_amount
  FROM order_tags WHERE reject_reason IS NULL
)
"""

CLEAN_CUSTOMERS_SQL = CLEANED_TABLES_SQL + "SELECT * FROM clean_customers"
CLEAN_PRODUCTS_SQL = CLEANED_TABLES_SQL + "SELECT * FROM clean_products"
CLEAN_ORDERS_SQL = CLEANED_TABLES_SQL + "SELECT * FROM clean_orders"
DROP_ORPHANS_SQL = CLEANED_TABLES_SQL + "SELECT * FROM cleaned_orders"
REJECT_ORDERS_SQL = CLEANED_TABLES_SQL + (
    "SELECT row_ord, order_id, reject_reason FROM order_tags WHERE reject_reason IS NOT NULL")
QUALITY_COUNTERS_SELECT = """
SELECT 'customers' AS table_name, 'duplicate_customers_removed' AS metric,
       CAST((SELECT count(*) FROM raw_customers) - (SELECT count(*) FROM clean_customers) AS BIGINT) AS value
UNION ALL SELECT 'customers', 'missing_regions_filled',
       CAST(count(*) AS BIGINT) FROM raw_customers
       WHERE region IS NULL AND row_ord IN (SELECT min(row_ord) FROM raw_customers GROUP BY customer_id)
UNION ALL SELECT 'products', 'duplicate_products_removed',
       CAST((SELECT count(*) FROM raw_products) - (SELECT count(*) FROM clean_products) AS BIGINT)
UNION ALL SELECT 'orders', 'duplicate_orders_removed', CAST(count(*) FILTER (WHERE reject_reason = 'duplicate') AS BIGINT) FROM order_tags
UNION ALL SELECT 'orders', 'invalid_quantity_rows_dropped', CAST(count(*) FILTER (WHERE reject_reason = 'invalid_quantity') AS BIGINT) FROM order_tags
UNION ALL SELECT 'orders', 'missing_amount_rows_dropped', CAST(count(*) FILTER (WHERE reject_reason = 'missing_amount') AS BIGINT) FROM order_tags
UNION ALL SELECT 'orders', 'orphaned_orders_dropped', CAST(count(*) FILTER (WHERE reject_reason = 'orphan') AS BIGINT) FROM order_tags
"""
QUALITY_REPORT_SQL = CLEANED_TABLES_SQL + QUALITY_COUNTERS_SELECT
