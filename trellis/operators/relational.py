"""Relational building blocks shared by the jobs.

"First" and "last" per key are aggregates of a packed struct rather than
ranking windows: the aggregate combines map-side, so a key that holds a large
share of the rows never has to be sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  largest: bool, count_as: str | None) -> DataFrame:
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
                      F.struct(*others).alias("_row"))
    # Rows with a null order value never win.
    guard = None
    for c in order_by:
        guard = F.col(c).isNotNull() if guard is None else guard & F.col(c).isNotNull()
    packed = F.when(guard, packed)
    pick = (F.max if largest else F.min)(packed).alias("_pick")
    aggs = [pick] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    out = df.groupBy(*keys).agg(*aggs).where(F.col("_pick").isNotNull())
    tail = [count_as] if count_as else []
    return out.select(*keys, *[F.col(f"_pick._row.{c}").alias(c) for c in others], *tail)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  count_as: str | None = None) -> DataFrame:
    """Each key's row with the smallest ``order_by`` values.

    Ties on ``order_by`` go to the smallest remaining columns, so the choice
    never depends on partitioning. ``count_as`` adds the key's row count.
    """
    return _pick_per_key(df, keys, order_by, False, count_as)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                 count_as: str | None = None) -> DataFrame:
    """Each key's row with the largest ``order_by`` values (an upsert of later rows)."""
    return _pick_per_key(df, keys, order_by, True, count_as)
