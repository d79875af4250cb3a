"""Row numbers and running totals over a whole table, without a single-task window."""

from __future__ import annotations

import random
from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trellis.session import fresh_dir
from trellis.sources.tables import write_table

#: Spark's increasing ids hold the partition above these bits and the row within it below.
_ROW_BITS = 33


def number_rows(df: DataFrame, *order: Column, column: str = "number") -> DataFrame:
    """Add ``column``: the row's place from 0 when all rows are sorted by ``order``.

    The rows are range-partitioned, sorted and written once; each partition's
    numbers start where those of the one before it end. Only one row per
    partition is ever broadcast. A column that is called ``column`` is replaced;
    rows that tie are numbered in no fixed order.
    """
    part, before = f"{column}_part", f"{column}_before"
    placed = write_table(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        column, F.monotonically_increasing_id()), fresh_dir(df.sparkSession, "numbered-rows"))
    sizes = placed.groupBy(F.shiftright(column, _ROW_BITS).alias(part)).agg(F.count("*").alias("n"))
    starts = sizes.select(part, (F.sum("n").over(Window.orderBy(part)) - F.col("n")).alias(before))
    return (placed.join(F.broadcast(starts), F.shiftright(column, _ROW_BITS) == F.col(part))
            .withColumn(column, F.col(before) + F.col(column).bitwiseAND((1 << _ROW_BITS) - 1))
            .select(*df.drop(column).columns, column))


def running_totals(df: DataFrame, amount: str, by: Sequence[str], order: str, column: str = "before") -> DataFrame:
    """Add ``column``: the sum of ``amount`` over the rows of the same group that come before this one.

    Rows are range-partitioned by group and ``order``, so a large group spreads over
    many tasks; the totals of its parts, one row each, give every part its start.
    ``order`` must differ between the rows of a group. Groups with a null key are left out.
    """
    part, start = f"{column}_part", f"{column}_start"
    placed = write_table(df.repartitionByRange(*by, order).withColumn(part, F.spark_partition_id()),
                         fresh_dir(df.sparkSession, "running-totals"))
    totals = placed.groupBy(*by, part).agg(F.sum(amount).alias("_total"))
    starts = totals.select(*by, part, (F.sum("_total").over(Window.partitionBy(*by).orderBy(part)) - F.col("_total")).alias(start))
    within = F.sum(amount).over(Window.partitionBy(*by, part).orderBy(order)) - F.col(amount)
    return placed.withColumn(column, within).join(starts, [*by, part]).withColumn(column, F.col(column) + F.col(start)).drop(part, start)


def shuffled_column(numbered: DataFrame, column: str, repeats: int, seed: int, number: str = "number") -> DataFrame:
    """The rows once per ``repeat`` (from 1), each time with the values of ``column`` dealt out anew.

    ``numbered`` comes from :func:`number_rows`, over an order that has nothing to do with
    the values. Row i gets the value of row ``(step * i + shift) mod n``; a step without a
    common factor with n makes that a permutation, so every repeat holds exactly the old values.
    """
    n, draw, moves = numbered.count(), random.Random(f"{seed}:{column}"), []
    while len(moves) < repeats:
        step = draw.randrange(1, max(2, min(n, 1 << 30)))
        if gcd(step, n) == 1:
            moves.append(F.struct(F.lit(len(moves) + 1).alias("repeat"), F.lit(step).cast("bigint").alias("step"),
                                  F.lit(draw.randrange(max(1, n))).cast("bigint").alias("shift")))
    rows = numbered.drop(column).withColumn("_move", F.explode(F.array(*moves)))
    rows = rows.withColumn("_from", (F.col(number) * F.col("_move.step") + F.col("_move.shift")) % F.lit(max(1, n)))
    return (rows.join(numbered.select(F.col(number).alias("_from"), column), "_from")
            .withColumn("repeat", F.col("_move.repeat")).drop("_from", "_move"))
