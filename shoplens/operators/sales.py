"""Revenue breakdowns over the cleaned orders.

Inputs are the cleaned orders and the cleaned customers and products (one row per id). Aggregations
by product or customer attributes first reduce the orders to one row per product or customer
(map-side partial aggregation absorbs hot products and customers) and only then join the
dimension. Rows per pair of customer and product can still pile up on one key; those joins split hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import index_label, month_label
from shoplens.functions.numbers import cents, money_sum, round_half_even
from shoplens.operators.joins import hot_keys, lookup_join
from shoplens.operators.ranking import global_rank


def _money(col: str) -> F.Column:
    return F.col(col).cast("double").alias(col)


def order_count(unique_orders: bool) -> F.Column:
    """Number of orders. Where each has one row, as in the cleaned table, counting rows saves a shuffle of the ids."""
    return F.count("order_id") if unique_orders else F.count_distinct("order_id")


def monthly_revenue(orders: DataFrame, unique_orders: bool = False) -> DataFrame:
    """Revenue (exact sum) and orders per ``yyyy-MM``; undated orders form the null month, last.

    An order of several rows counts once; pass ``unique_orders`` if there are none.
    """
    agg = (orders.groupBy(month_label(F.col("order_date")).alias("month"))
           .agg(money_sum(F.col("total_amount")).alias("revenue"),
                order_count(unique_orders).alias("orders")))
    return agg.select("month", _money("revenue"), "orders").orderBy(F.asc_nulls_last("month"))


def per_product(orders: DataFrame) -> DataFrame:
    """Orders reduced to one row per product_id: revenue (decimal), units, order rows."""
    return orders.groupBy("product_id").agg(
        money_sum(F.col("total_amount")).alias("revenue"),
        F.sum("quantity").alias("units_sold"),
        F.count("order_id").alias("orders"))


def per_customer(orders: DataFrame, unique_orders: bool = False) -> DataFrame:
    """Orders reduced to one row per customer_id: revenue (decimal), orders and their rows."""
    return orders.groupBy("customer_id").agg(
        money_sum(F.col("total_amount")).alias("revenue"),
        order_count(unique_orders).alias("orders"),
        F.count("order_id").alias("order_rows"))


def top_products(orders: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the highest revenue (ties by product_id); products lacking a name or category are left out."""
    named = products.filter(F.col("product_name").isNotNull() & F.col("category").isNotNull())
    joined = per_product(orders).join(named.select("product_id", "product_name", "category"), "product_id")
    top = joined.orderBy(F.desc("revenue"), F.asc("product_id")).limit(n)
    return top.select("product_id", "product_name", "category", _money("revenue"),
                      F.col("units_sold").cast("bigint").alias("units_sold"))


def revenue_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units per category (null categories left out), revenue descending."""
    joined = per_product(orders).join(
        products.filter(F.col("category").isNotNull()).select("product_id", "category"), "product_id")
    agg = joined.groupBy("category").agg(F.sum("revenue").alias("revenue"),
                                         F.sum("units_sold").alias("units_sold"))
    return (agg.select("category", _money("revenue"), F.col("units_sold").cast("bigint").alias("units_sold"))
            .orderBy(F.desc("revenue"), F.asc("category")))


def revenue_by_region(orders: DataFrame, customers: DataFrame, unique_orders: bool = False) -> DataFrame:
    """Revenue, orders and mean amount of a row (half to even, 2 places) per region, revenue descending."""
    joined = per_customer(orders, unique_orders).join(customers.select("customer_id", "region"), "customer_id")
    agg = joined.groupBy("region").agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"), F.sum("order_rows").alias("order_rows"))
    avg = round_half_even(F.col("revenue").cast("double") / F.col("order_rows"), 2)
    return (agg.select("region", _money("revenue"), F.col("orders").cast("bigint").alias("orders"),
                       avg.alias("avg_order_value"))
            .orderBy(F.desc("revenue"), F.asc("region")))


def enriched_orders(orders: DataFrame, products: DataFrame, customers: DataFrame,
                    hot_products: DataFrame | None = None, hot_customers: DataFrame | None = None) -> DataFrame:
    """Every cleaned order with its product's name, category and price and its customer's name and region.

    ``hot_products`` / ``hot_customers`` may pass hot ids counted elsewhere (e.g. on raw orders).
    """
    with_product = lookup_join(orders, products.select("product_id", "product_name", "category", "unit_price"),
                               "product_id", spread=["order_id"],
                               hot=hot_products if hot_products is not None else hot_keys(orders, "product_id"))
    return (lookup_join(with_product, customers.select("customer_id", "name", "region"), "customer_id",
                        spread=["order_id"],
                        hot=hot_customers if hot_customers is not None else hot_keys(orders, "customer_id"))
            .select("order_id", "customer_id", "order_date", "product_id", "quantity", "total_amount",
                    "product_name", "category", "unit_price", "name", "region"))


def price_orders(orders: DataFrame, products: DataFrame, hot_products: DataFrame | None = None) -> DataFrame:
    """Expected amount (quantity x unit price, half to even) and whether the charged amount matches to the cent."""
    joined = lookup_join(orders, products.select("product_id", "unit_price"), "product_id", spread=["order_id"],
                         hot=hot_products)
    expected = round_half_even(F.col("quantity") * F.col("unit_price"), 2)
    return joined.select(
        "order_id", "quantity", "unit_price", "total_amount",
        expected.alias("expected_amount"),
        F.when(expected.isNotNull(), cents(F.col("total_amount")) == cents(expected)).alias("amount_matches"),
    )


def region_monthly_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and orders per (region, month) of dated orders."""
    per_cust_month = (orders.filter(F.col("order_date").isNotNull())
                      .groupBy("customer_id", month_label(F.col("order_date")).alias("month"))
                      .agg(money_sum(F.col("total_amount")).alias("revenue"), F.count("order_id").alias("orders")))
    joined = per_cust_month.join(customers.select("customer_id", "region"), "customer_id")
    agg = joined.groupBy("region", "month").agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    return (agg.select("region", "month", _money("revenue"), F.col("orders").cast("bigint").alias("orders"))
            .orderBy("region", "month"))


def category_monthly_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and orders per (category, month) of dated orders; null categories left out."""
    per_prod_month = (orders.filter(F.col("order_date").isNotNull())
                      .groupBy("product_id", month_label(F.col("order_date")).alias("month"))
                      .agg(money_sum(F.col("total_amount")).alias("revenue"),
                           F.sum("quantity").alias("units_sold"), F.count("order_id").alias("orders")))
    joined = per_prod_month.join(
        products.filter(F.col("category").isNotNull()).select("product_id", "category"), "product_id")
    agg = joined.groupBy("category", "month").agg(
        F.sum("revenue").alias("revenue"), F.sum("units_sold").alias("units_sold"), F.sum("orders").alias("orders"))
    return (agg.select("category", "month", _money("revenue"),
                       F.col("units_sold").cast("bigint").alias("units_sold"),
                       F.col("orders").cast("bigint").alias("orders"))
            .orderBy("category", "month"))


def top_products_by_region(orders: DataFrame, customers: DataFrame, n: int = 10,
                           hot_customers: DataFrame | None = None) -> DataFrame:
    """Per region, the n products with the highest revenue (ties by product_id), ranked 1..n.

    Orders are first reduced per (customer, product); the top-n filter on ``row_number`` lets
    Spark cut each region to n rows per task before the final shuffle. ``hot_customers`` may pass hot
    ids counted elsewhere (e.g. on raw orders).
    """
    pairs = orders.groupBy("customer_id", "product_id").agg(
        money_sum(F.col("total_amount")).alias("revenue"), F.sum("quantity").alias("units_sold"))
    per_region = (lookup_join(pairs, customers.select("customer_id", "region"), "customer_id", spread=["product_id"],
                              hot=hot_customers)
                  .groupBy("region", "product_id")
                  .agg(F.sum("revenue").alias("revenue"), F.sum("units_sold").alias("units_sold")))
    order = Window.partitionBy("region").orderBy(F.desc("revenue"), F.asc("product_id"))
    ranked = per_region.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    return ranked.select("region", F.col("rank").cast("int").alias("rank"), "product_id", _money("revenue"),
                         F.col("units_sold").cast("bigint").alias("units_sold")).orderBy("region", "rank")


def weekly_revenue(orders: DataFrame) -> DataFrame:
    """Revenue and orders per ISO week (identified by its Monday) of dated orders, ascending."""
    agg = (orders.filter(F.col("order_date").isNotNull())
           .groupBy(F.date_trunc("week", F.col("order_date")).cast("date").alias("week_start"))
           .agg(money_sum(F.col("total_amount")).alias("revenue"), F.count("order_id").alias("orders")))
    return agg.select("week_start", _money("revenue"), "orders").orderBy("week_start")


def category_region_revenue(orders: DataFrame, products: DataFrame, customers: DataFrame,
                            hot_products: DataFrame | None = None, hot_customers: DataFrame | None = None) -> DataFrame:
    """Revenue and orders per (product category, customer region); null categories left out.

    Orders are reduced per (customer, product) and then per (customer, category), so each join sees at
    most one row per pair. ``hot_products`` / ``hot_customers`` may pass hot ids counted elsewhere.
    """
    pairs = orders.groupBy("customer_id", "product_id").agg(
        money_sum(F.col("total_amount")).alias("revenue"), F.count("order_id").alias("orders"))
    named = products.filter(F.col("category").isNotNull()).select("product_id", "category")
    spend = (lookup_join(pairs, named, "product_id", spread=["customer_id"], hot=hot_products)
             .groupBy("customer_id", "category").agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders")))
    joined = lookup_join(spend, customers.select("customer_id", "region"), "customer_id", spread=["category"],
                         hot=hot_customers)
    agg = joined.groupBy("category", "region").agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    return (agg.select("category", "region", _money("revenue"), F.col("orders").cast("bigint").alias("orders"))
            .orderBy(F.desc("revenue"), "category", "region"))


def amount_mismatch_by_product_month(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per (product, month) of dated orders: orders, orders charged other than quantity x unit price,
    and the net difference charged (promotions and refunds are negative).

    Orders are first reduced per (product, month, quantity, amount): a best-selling product
    collapses to its distinct quantity/amount pairs before the price lookup.
    """
    cells = (orders.filter(F.col("order_date").isNotNull())
             .groupBy("product_id", month_label(F.col("order_date")).alias("month"), "quantity", "total_amount")
             .agg(F.count("order_id").alias("orders")))
    priced = cells.join(products.filter(F.col("unit_price").isNotNull()).select("product_id", "unit_price"),
                        "product_id")
    expected = cents(round_half_even(F.col("quantity") * F.col("unit_price"), 2))
    diff = cents(F.col("total_amount")) - expected
    agg = priced.groupBy("product_id", "month").agg(
        F.sum("orders").alias("orders"),
        F.sum(F.when(diff != 0, F.col("orders")).otherwise(0)).alias("mismatched_orders"),
        F.sum(diff * F.col("orders")).alias("difference"))
    return (agg.select("product_id", "month", F.col("orders").cast("bigint").alias("orders"),
                       F.col("mismatched_orders").cast("bigint").alias("mismatched_orders"),
                       F.col("difference").cast("double").alias("difference"))
            .orderBy("product_id", "month"))


ABC_BLOCK_ROWS = 100_000  # ranked products whose running revenue is summed in one window


def product_abc_classes(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, revenue rank and ABC class of every catalogue product, sold or not.

    A product is A while the products ranked before it hold less than 80% of all positive revenue, B up
    to 95%, and C beyond or without revenue. The running revenue is the sum of all earlier blocks of
    ranks plus a window within the block, so no window spans the whole catalogue.
    """
    earned = (products.select("product_id").join(per_product(orders).select("product_id", "revenue"), "product_id", "left")
              .select("product_id", F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue")))
    ranked = (global_rank(earned, [F.desc("revenue"), F.asc("product_id")], "revenue_rank")
              .withColumn("block", F.floor((F.col("revenue_rank") - 1) / ABC_BLOCK_ROWS))
              .withColumn("gain", F.greatest("revenue", F.lit(0).cast("decimal(38,2)"))))
    blocks = ranked.groupBy("block").agg(F.sum("gain").alias("block_gain"))
    offsets = blocks.select("block", (F.sum("block_gain").over(Window.orderBy("block")) - F.col("block_gain")).alias("earlier"),
                            F.sum("block_gain").over(Window.partitionBy(F.lit(1))).alias("total"))
    within = F.sum("gain").over(Window.partitionBy("block").orderBy("revenue_rank")) - F.col("gain")
    share = (F.col("earlier") + F.col("within")).cast("decimal(34,2)") * 100
    total = F.col("total").cast("decimal(34,2)")
    letter = (F.when(F.col("revenue") <= 0, "C").when(share < total * 80, "A").when(share < total * 95, "B").otherwise("C"))
    return (ranked.withColumn("within", within).join(offsets, "block")
            .select("product_id", _money("revenue"), "revenue_rank", letter.alias("abc_class")))


def category_revenue_forecast(monthly: DataFrame, months_ahead: int = 3) -> DataFrame:
    """Each category's revenue in the months after the data ends, on the least-squares line through its history.

    ``monthly`` is the result of :func:`category_monthly_revenue`. The history spans the first to the last
    month of all categories; a month without sales counts as 0. The line follows from five sums per category.
    """
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int") - 1
    rows = monthly.select("category", number.alias("number"), "revenue")
    span = rows.agg(F.min("number").alias("first"), (F.max("number") - F.min("number") + 1).cast("double").alias("m"))
    x, m = F.col("number") - F.col("first") + 1, F.col("m")
    sums = (rows.crossJoin(F.broadcast(span)).groupBy("category", "first", "m")  # one row of bounds
            .agg(F.sum("revenue").alias("y"), F.sum(x * F.col("revenue")).alias("xy")))
    mean_x = (m + 1) / 2
    slope = F.when(m > 1, (F.col("xy") - mean_x * F.col("y")) / (m * (m * m - 1) / 12)).otherwise(F.lit(0.0))
    ahead = sums.withColumn("slope", slope).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(months_ahead))))
    return ahead.select("category", index_label(F.col("first") + m.cast("int") - 1 + F.col("step")).alias("month"),
                        (F.col("y") / m + F.col("slope") * (m + F.col("step") - mean_x)).alias("forecast_revenue")
                        ).orderBy("category", "month")


# Reference statements in DuckDB SQL; each continues cleaning.CLEANED_TABLES_SQL.
MONTHLY_REVENUE_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM cleaned_orders GROUP BY 1 ORDER BY 1 NULLS LAST
"""
TOP_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, p.category, CAST(sum(CAST(o.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(sum(o.quantity) AS BIGINT) AS units_sold
FROM cleaned_orders o JOIN clean_products p USING (product_id)
WHERE p.product_name IS NOT NULL AND p.category IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY sum(CAST(o.total_amount AS DECIMAL(18,2))) DESC, p.product_id LIMIT 10
"""
REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, CAST(sum(CAST(o.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(sum(o.quantity) AS BIGINT) AS units_sold
FROM cleaned_orders o JOIN clean_products p USING (product_id)
WHERE p.category IS NOT NULL GROUP BY 1 ORDER BY revenue DESC, category
"""
REVENUE_BY_REGION_SQL = """
SELECT c.region, CAST(sum(CAST(o.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
       round_even(CAST(sum(CAST(o.total_amount AS DECIMAL(18,2))) AS DOUBLE) / count(*) * 100, 0) / 100 AS avg_order_value
FROM cleaned_orders o JOIN clean_customers c USING (customer_id)
GROUP BY 1 ORDER BY revenue DESC, region
"""
ENRICHED_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, o.order_date, o.product_id, o.quantity, o.total_amount,
       p.product_name, p.category, p.unit_price, c.name, c.region
FROM cleaned_orders o JOIN clean_products p USING (product_id) JOIN clean_customers c USING (customer_id)
"""
PRICE_ORDERS_SQL = """
SELECT o.order_id, o.quantity, p.unit_price, o.total_amount,
       round_even(o.quantity * p.unit_price * 100, 0) / 100 AS expected_amount,
       CAST(o.total_amount AS DECIMAL(18,2)) = CAST(round_even(o.quantity * p.unit_price * 100, 0) / 100 AS DECIMAL(18,2)) AS amount_matches
FROM cleaned_orders o JOIN clean_products p USING (product_id)
"""
REGION_MONTHLY_REVENUE_SQL = """
SELECT c.region, strftime(o.order_date, '%Y-%m') AS month,
       CAST(sum(CAST(o.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders
FROM cleaned_orders o JOIN clean_customers c USING (customer_id)
WHERE o.order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""
CATEGORY_MONTHLY_REVENUE_SQL = """
SELECT p.category, strftime(o.order_date, '%Y-%m') AS month,
       CAST(sum(CAST(o.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue, CAST(sum(o.quantity) AS BIGINT) AS units_sold,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders
FROM cleaned_orders o JOIN clean_products p USING (product_id)
WHERE o.order_date IS NOT NULL AND p.category IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""
TOP_PRODUCTS_BY_REGION_SQL = """
SELECT region, CAST(rank AS INT) AS rank, product_id, revenue, units_sold FROM (
  SELECT c.region, o.product_id, CAST(sum(CAST(o.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
         CAST(sum(o.quantity) AS BIGINT) AS units_sold,
         row_number() OVER (PARTITION BY c.region ORDER BY sum(CAST(o.total_amount AS DECIMAL(18,2))) DESC, o.product_id) AS rank
  FROM cleaned_orders o JOIN clean_customers c USING (customer_id) GROUP BY 1, 2)
WHERE rank <= 10 ORDER BY region, rank
"""
WEEKLY_REVENUE_SQL = """
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM cleaned_orders WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""
CATEGORY_REGION_REVENUE_SQL = """
SELECT p.category, c.region, CAST(sum(CAST(o.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders
FROM cleaned_orders o JOIN clean_products p USING (product_id) JOIN clean_customers c USING (customer_id)
WHERE p.category IS NOT NULL GROUP BY 1, 2 ORDER BY revenue DESC, 1, 2
"""
AMOUNT_MISMATCH_BY_PRODUCT_MONTH_SQL = """
, priced AS (
  SELECT o.product_id, strftime(o.order_date, '%Y-%m') AS month, o.order_id,
         CAST(o.total_amount AS DECIMAL(18,2)) - CAST(round_even(o.quantity * p.unit_price * 100, 0) / 100 AS DECIMAL(18,2)) AS diff
  FROM cleaned_orders o JOIN clean_products p USING (product_id)
  WHERE o.order_date IS NOT NULL AND p.unit_price IS NOT NULL)
SELECT product_id, month, CAST(count(*) AS BIGINT) AS orders, CAST(count(*) FILTER (WHERE diff <> 0) AS BIGINT) AS mismatched_orders,
       CAST(sum(diff) AS DOUBLE) AS difference
FROM priced GROUP BY 1, 2 ORDER BY 1, 2
"""
PRODUCT_ABC_CLASSES_SQL = """
, earned AS (
  SELECT p.product_id, coalesce(sum(CAST(o.total_amount AS DECIMAL(18,2))), 0) AS revenue
  FROM clean_products p LEFT JOIN cleaned_orders o USING (product_id) GROUP BY 1),
ranked AS (
  SELECT *, row_number() OVER w AS revenue_rank, sum(greatest(revenue, 0)) OVER w - greatest(revenue, 0) AS before,
         sum(greatest(revenue, 0)) OVER () AS total
  FROM earned WINDOW w AS (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING))
SELECT product_id, CAST(revenue AS DOUBLE) AS revenue, revenue_rank,
       CASE WHEN revenue <= 0 THEN 'C' WHEN before / total < 0.8 THEN 'A' WHEN before / total < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""
CATEGORY_REVENUE_FORECAST_SQL = """
, sold AS (
  SELECT p.category, CAST(date_trunc('month', o.order_date) AS DATE) AS month, sum(CAST(o.total_amount AS DECIMAL(18,2))) AS revenue
  FROM cleaned_orders o JOIN clean_products p USING (product_id)
  WHERE p.category IS NOT NULL AND o.order_date IS NOT NULL GROUP BY 1, 2),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM sold),
numbered AS (SELECT month, row_number() OVER (ORDER BY month) AS x FROM months),
filled AS (
  SELECT c.category, n.x, CAST(coalesce(s.revenue, 0) AS DOUBLE) AS y
  FROM (SELECT DISTINCT category FROM sold) c CROSS JOIN numbered n LEFT JOIN sold s ON s.category = c.category AND s.month = n.month),
lines AS (SELECT category, coalesce(regr_slope(y, x), 0) AS slope, avg(y) AS mean_y, avg(x) AS mean_x, max(x) AS m FROM filled GROUP BY 1)
SELECT category, strftime((SELECT max(month) FROM months) + to_months(CAST(k AS INT)), '%Y-%m') AS month,
       mean_y + slope * (m + k - mean_x) AS forecast_revenue
FROM lines CROSS JOIN range(1, 4) AS steps(k)
"""
