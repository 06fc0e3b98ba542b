"""Raw tables with their fixed column types.

Columns are bound by name and cast to the declared type, so a file with extra or reordered
columns reads the same. Only the declared columns reach the scan (column pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import data_path

RAW_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "raw_customers": [("row_ord", "bigint"), ("customer_id", "string"), ("name", "string"),
                      ("region", "string"), ("join_date", "string")],
    "raw_products": [("row_ord", "bigint"), ("product_id", "string"), ("product_name", "string"),
                     ("category", "string"), ("unit_price", "string")],
    "raw_orders": [("row_ord", "bigint"), ("order_id", "string"), ("customer_id", "string"),
                   ("order_date", "string"), ("product_id", "string"), ("quantity", "bigint"),
                   ("total_amount", "double"), ("ingested_at", "timestamp")],
    "listings": [("row_ord", "bigint"), ("brand", "string"), ("model", "string"), ("color", "string"),
                 ("memory", "string"), ("storage", "string"), ("rating", "string"),
                 ("selling_price", "string"), ("original_price", "string")],
}

CLEAN_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "customers": [("customer_id", "string"), ("name", "string"), ("region", "string"),
                  ("join_date", "date")],
    "products": [("product_id", "string"), ("product_name", "string"), ("category", "string"),
                 ("unit_price", "double")],
    "orders": [("order_id", "string"), ("customer_id", "string"), ("order_date", "date"),
               ("product_id", "string"), ("quantity", "bigint"), ("total_amount", "double")],
}


def ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns)


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select ``columns`` by name and cast each to its type. A NaN double becomes null."""
    exprs = []
    for name, dtype in columns:
        col = F.col(name).cast(dtype)
        if dtype == "double":
            col = F.nanvl(col, F.lit(None).cast("double"))
        exprs.append(col.alias(name))
    return df.select(*exprs)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table (``raw_customers``, ``raw_products``, ``raw_orders``, ``listings``)."""
    return conform(spark.read.parquet(data_path(data_dir, name)), RAW_SCHEMAS[name])


def read_raw_sales(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three raw sales tables: customers, products, orders."""
    return (read_table(spark, data_dir, "raw_customers"), read_table(spark, data_dir, "raw_products"),
            read_table(spark, data_dir, "raw_orders"))


def read_clean_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a cleaned table written by the cleaning job."""
    return conform(spark.read.parquet(path), CLEAN_SCHEMAS[name])
