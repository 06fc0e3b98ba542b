"""Date parsing and month buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_OR_TIME = "yyyy-MM-dd[ HH:mm:ss]"
_PLAIN_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PLAIN_TIME = r"( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"


def parse_iso_date(text: Column, what: str = "date", time_of_day: bool = True) -> Column:
    """ISO date text as a DATE; a time of day is dropped, or an error without ``time_of_day``.

    Null stays null; any other text fails the job, whatever the session's ANSI setting. Text of the usual form
    is cast, which takes a fraction of the time of parsing it by a pattern.
    """
    plain = text.rlike(_PLAIN_DATE + (_PLAIN_TIME if time_of_day else "") + r"\z")
    cast = F.when(plain, F.substring(text, 1, 10).try_cast("date"))
    parsed = F.try_to_date(text, ISO_DATE_OR_TIME if time_of_day else "yyyy-MM-dd")
    return F.coalesce(cast, F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unreadable {what}: "), text)),
    ).otherwise(parsed))


def month_label(date: Column) -> Column:
    """Calendar month as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def month_index(date: Column) -> Column:
    """Months since year 0 (``year * 12 + month - 1``); differences count calendar months."""
    return F.year(date) * F.lit(12) + F.month(date) - F.lit(1)


def index_label(index: Column) -> Column:
    """Inverse of :func:`month_index` as a ``yyyy-MM`` label."""
    return F.format_string("%04d-%02d", F.floor(index / F.lit(12)).cast("int"),
                           (F.pmod(index, F.lit(12)) + F.lit(1)).cast("int"))
