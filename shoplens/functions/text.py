"""Text cleanup expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace of any kind: ASCII spaces and controls, Unicode separators (NBSP, thin spaces, ...),
# NEL and the information separators U+001C..U+001F.
_WS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"
_SURROUNDING_WS = rf"^{_WS}+|{_WS}+$"


def strip_ws(col: Column) -> Column:
    """Remove surrounding whitespace of any kind; null stays null. (``trim`` only removes spaces.)"""
    return F.regexp_replace(col, _SURROUNDING_WS, "")


def title_case(col: Column) -> Column:
    """Capitalise every run of letters: first letter upper case, the rest lower case.

    ``north-east`` -> ``North-East``, ``men's wear`` -> ``Men'S Wear``, ``4k tv`` -> ``4K Tv``.
    ``initcap`` only restarts after a space, so the text is split into letter and non-letter runs.
    """
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))),
        ).otherwise(run),
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def matches_ci(col: Column, pattern: str) -> Column:
    """Case-insensitive regular-expression search anywhere in ``col``; null never matches."""
    return F.coalesce(col.rlike("(?iu)" + pattern), F.lit(False))
