"""Setting aside raw rows whose dates or prices can't be read, so that they don't stop the cleaning of the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import strip_ws

_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _readable_date(text: Column, time: str = "") -> Column:
    return text.rlike(_DATE + time + r"\z") & F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull()


#: For each raw table, the checked column and whether its text can be read.
CHECKS = {
    "raw_customers": ("join_date", _readable_date),
    "raw_products": ("unit_price", lambda text: strip_ws(text).rlike(_NUMBER)),
    "raw_orders": ("order_date", lambda text: _readable_date(text, _TIME)),
}


def unreadable(table: str) -> Column:
    """Whether a row of the raw ``table`` has text in its date or price column that the cleaning can't read; never null."""
    column, readable = CHECKS[table]
    return F.col(column).isNotNull() & ~readable(F.col(column))


def unreadable_values(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each unreadable value: table, row position, column and the text as it is."""
    found = None
    for table, rows in tables.items():
        column = CHECKS[table][0]
        part = rows.filter(unreadable(table)).select(F.lit(table).alias("table_name"), "row_ord", F.lit(column).alias("column_name"),
                                                     F.col(column).alias("value"))
        found = part if found is None else found.unionAll(part)
    return found


# Reference statement in DuckDB SQL over the raw tables.
UNREADABLE_VALUES_SQL = r"""
SELECT 'raw_customers' AS table_name, row_ord, 'join_date' AS column_name, join_date AS value FROM raw_customers
WHERE join_date IS NOT NULL AND NOT (regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(join_date AS DATE) IS NOT NULL)
UNION ALL SELECT 'raw_products', row_ord, 'unit_price', unit_price FROM raw_products
WHERE unit_price IS NOT NULL AND NOT regexp_full_match(regexp_replace(unit_price, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
UNION ALL SELECT 'raw_orders', row_ord, 'order_date', order_date FROM raw_orders
WHERE order_date IS NOT NULL AND NOT (regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
                                      AND TRY_CAST(substring(order_date, 1, 10) AS DATE) IS NOT NULL)
"""
