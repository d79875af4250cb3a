"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.session import fresh_dir
from trellis.sources.tables import write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, component) for every node that an edge (a, b) joins to another one.

    The component is the smallest id that can be reached. Each round first links
    all larger neighbours of a node to its smallest neighbour, then all smaller
    ones, until every component is a star around its smallest id; the number of
    rounds grows with the logarithm of the longest path. A round is two
    aggregates that are joined back to the edges, so a node with very many
    neighbours is never gathered in one place. Rounds are written to the shared
    folder, which cuts the lineage. Edges with a null end are ignored.
    """
    spark = edges.sparkSession

    def kept(pairs: DataFrame) -> DataFrame:
        return write_table(pairs.filter("a <> b").distinct(), fresh_dir(spark, "components"))

    def mark(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    pairs = kept(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    seen, now = None, mark(pairs)
    while now != seen and now[0]:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        pairs = kept(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = pairs.groupBy("a").agg(F.min("b").alias("m"))
        pairs = kept(pairs.join(least, "a").select("b", "m").toDF("a", "b").unionByName(least.toDF("a", "b")))
        seen, now = now, mark(pairs)
    roots = pairs.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return pairs.toDF("id", "component").unionByName(roots)
