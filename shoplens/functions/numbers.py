"""Number parsing, rounding and money arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.text import strip_ws

MONEY = "decimal(18,2)"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def round_half_even(col: Column, places: int) -> Column:
    """Round on the scaled double, half to even: ``rint(x * 10^d) / 10^d`` (so 0.125 -> 0.12)."""
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def cents(col: Column) -> Column:
    """A money double with at most two places as an exact decimal."""
    return col.cast(MONEY)


def money_sum(col: Column) -> Column:
    """Exact sum of two-place amounts (decimal), independent of partitioning and row order."""
    return F.sum(cents(col))


def round_half_away_cents(total: Column, count: Column) -> Column:
    """Exact mean of decimal amounts, ``total / count``, rounded half away from zero to cents.

    Works in integer cents so that a mean such as 43.125 always rounds to 43.13.
    """
    total_cents = (total * F.lit(100)).cast("decimal(38,0)")
    doubled = F.abs(total_cents) * F.lit(2) + count
    rounded = F.floor(doubled / (count * F.lit(2)))
    return (F.signum(total_cents) * rounded / F.lit(100.0)).cast("double")


def strict_number(text: Column, what: str) -> Column:
    """Surrounding-space-free text as a double; text that is not a number fails the job."""
    stripped = strip_ws(text)
    parsed = F.when(stripped.rlike(_DECIMAL_TEXT), stripped.try_cast("double"))
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{what} is not a number: "), text)),
    ).otherwise(parsed)


def lenient_number(text: Column) -> Column:
    """Text that is a plain decimal number (spaces aside) as a double, anything else null."""
    stripped = strip_ws(text)
    return F.when(stripped.rlike(_DECIMAL_TEXT), stripped.try_cast("double"))


def first_number(text: Column, pattern: str) -> Column:
    """The first match of ``pattern`` read as a double; null when nothing (or nothing numeric) matches."""
    return F.nullif(F.regexp_extract(text, pattern, 0), F.lit("")).try_cast("double")


def price_band(price: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed band ``(edges[i], edges[i+1]]`` holding ``price``; null outside all."""
    expr = None
    for low, high, label in zip(edges[:-1], edges[1:], labels):
        cond = price > F.lit(low)
        if high != float("inf"):
            cond = cond & (price <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
