"""Seeded pseudo-random draws that depend only on the row's values, never on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_int(seed: int, salt: str, key: Column, k: Column | int) -> Column:
    """Uniform integer in ``[0, k)`` from a hash of (seed, salt, key)."""
    k_col = k if isinstance(k, Column) else F.lit(k)
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), key), k_col.cast("long"))


def draw_order(seed: int, salt: str, key: Column) -> Column:
    """A sort key that shuffles rows reproducibly; break ties with ``key`` itself."""
    return F.xxhash64(F.lit(seed), F.lit(salt), key)


def format_id(prefix: str, number: Column, width: int) -> Column:
    """``prefix`` plus ``number`` zero-padded to at least ``width`` digits (never truncated)."""
    return F.format_string(f"{prefix}%0{width}d", number.cast("long"))
