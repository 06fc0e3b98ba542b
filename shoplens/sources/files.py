"""Headed CSV files: scan with name binding and null tokens, and overwrite-style sink."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.session import cut_lineage
from shoplens.sources.tables import RAW_SCHEMAS, conform

# Text that spreadsheet-style CSV readers treat as a missing value (besides the empty field).
NULL_TOKENS = ["#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
               "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


# Column titles of the scraped listings.
LISTING_TITLES = {"brand": "Brand", "model": "Model", "color": "Color", "memory": "Memory", "storage": "Storage",
                  "rating": "Rating", "selling_price": "Selling Price", "original_price": "Original Price"}


def csv_scan(spark: SparkSession, path: str, columns: Sequence[str], multi_line: bool = False,
             add_row_ord: bool = True, titles: Mapping[str, str] | None = None) -> DataFrame:
    """Read headed CSV text, binding ``columns`` by header name, all as strings.

    ``titles`` gives the header of columns that are titled otherwise in the file. Empty fields and null
    tokens become null, quoted or not. ``row_ord`` numbers the rows from 0 in file order (see
    :func:`number_rows`). ``multi_line`` (quoted newlines) is opt-in because it stops files from being split.
    """
    df = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
          .option("inferSchema", False).csv(path))
    fields = {c: F.col(f"`{(titles or {}).get(c, c)}`") for c in columns}
    cols = [F.when(~field.isin("", *NULL_TOKENS), field).alias(c) for c, field in fields.items()]
    return number_rows(df, cols) if add_row_ord else df.select(*cols)


def number_rows(files: DataFrame, cols: Sequence[Column]) -> DataFrame:
    """``cols`` of a file scan after ``row_ord``, the row's position in the files, counted from 0.

    The rows of each input split are counted first; a row's number is the count of all earlier splits plus
    its place in its own. Nothing is sorted but the list of splits.
    """
    split = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start")]
    rows = files.select(*cols, *split, F.monotonically_increasing_id().alias("_id"))
    splits = rows.groupBy("_file", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    offsets = splits.select("_file", "_start", (F.sum("_rows").over(Window.orderBy("_file", "_start")) - F.col("_rows")
                                                - F.col("_first")).alias("_shift"))
    numbered = rows.join(F.broadcast(offsets), ["_file", "_start"]).withColumn("row_ord", F.col("_id") + F.col("_shift"))
    return numbered.select("row_ord", *[c for c in rows.columns if not c.startswith("_")])


def read_csv_table(spark: SparkSession, path: str, name: str, titles: Mapping[str, str] | None = None) -> DataFrame:
    """A raw table (see :mod:`shoplens.sources.tables`) from headed CSV files, typed and numbered in file order.

    CSV exports carry no arrival times. The table is kept in the checkpoint folder, so the text is parsed once.
    """
    schema = [(column, dtype) for column, dtype in RAW_SCHEMAS[name] if column != "ingested_at"]
    columns = [column for column, _ in schema if column != "row_ord"]
    return cut_lineage(conform(csv_scan(spark, path, columns, multi_line=True, titles=titles), schema))


def csv_sink(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headed CSV; values are written as they are (no trimming)."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
