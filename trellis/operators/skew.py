"""Joins that split hot keys across tasks.

A key that holds a large share of one side would otherwise land in a single
task, and a join that fans out (pairs within a user, ratings times matrix
columns) multiplies that task's work. Here every key above a given size is
listed with the number of parts it needs; its rows on the big side are spread
over that many salt values, and the other side is copied to each of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.session import fresh_dir
from trellis.sources.tables import write_table


def hot_key_salts(sizes: DataFrame, keys: Sequence[str], size_col: str, rows_per_task: int) -> DataFrame:
    """Every key whose size exceeds ``rows_per_task``, with the number of salts it needs.

    The list is written, so the joins that use it know its size and Spark
    picks their strategy from that.
    """
    hot = sizes.where(F.col(size_col) > F.lit(rows_per_task)).select(
        *keys, F.ceil(F.col(size_col) / F.lit(rows_per_task)).cast("int").alias("_salts"))
    return write_table(hot, fresh_dir(sizes.sparkSession, "hot-keys"))


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], salts: DataFrame,
                spread_by: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join ``big`` and ``small`` on ``keys``, splitting hot keys of ``big``.

    ``salts`` comes from :func:`hot_key_salts`; ``spread_by`` are columns of
    ``big`` whose hash spreads a hot key's rows over its salts.
    """
    keys = list(keys)
    n = F.coalesce(F.col("_salts"), F.lit(1))
    b = (big.join(salts, keys, "left")
         .withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), n).cast("int"))
         .drop("_salts"))
    sm = (small.join(salts, keys, "left")
          .withColumn("_salt", F.explode(F.sequence(F.lit(0), n - F.lit(1))))
          .drop("_salts"))
    return b.join(sm, keys + ["_salt"], how).drop("_salt")
