"""Column expressions used inside the jobs. All are built-in Spark SQL functions (no Python UDFs)."""

from shoplens.functions.dates import month_index, month_label, parse_iso_date
from shoplens.functions.numbers import (
    cents,
    first_number,
    lenient_number,
    money_sum,
    price_band,
    round_half_away_cents,
    round_half_even,
    strict_number,
)
from shoplens.functions.text import matches_ci, strip_ws, title_case

__all__ = [
    "cents", "first_number", "lenient_number", "matches_ci", "money_sum", "month_index",
    "month_label", "parse_iso_date", "price_band", "round_half_away_cents", "round_half_even",
    "strict_number", "strip_ws", "title_case",
]
