"""The hot-key split join gives exactly the rows of a plain join."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import rows_of
from trellis.operators.skew import hot_key_salts, salted_join


def test_salted_join_equals_plain_join(spark):
    # One key holds most of the big side; key 3 has no partner; key 9 only on the small side.
    big = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 0), (2, 1), (3, 0)], "k int, v int")
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (9, "z")], "k int, w string")
    sizes = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    salts = hot_key_salts(sizes, ["k"], "n", rows_per_task=4)
    assert {r.k: r._salts for r in salts.collect()} == {1: 13}
    for how in ("inner", "left"):
        got = salted_join(big, small, ["k"], salts, spread_by=["v"], how=how).select("k", "v", "w")
        want = big.join(small, "k", how).select("k", "v", "w")
        assert rows_of(got) == rows_of(want)


def test_every_hot_key_is_split(spark):
    sizes = spark.range(12000).select(F.col("id").alias("k"), (F.col("id") + 11).alias("n"))
    salts = hot_key_salts(sizes, ["k"], "n", rows_per_task=10)
    assert salts.count() == 12000
    assert salts.agg(F.min("_salts")).first()[0] == 2
