"""Directed graphs: distinct edges, adjacency, rank contributions and PageRank.

The PageRank here is the source-seeded variant: only nodes with out-edges
start with rank 1.0, and every round rebuilds ranks from contributions alone
(``0.15 + 0.85 * received``). A node that receives nothing drops out and
sends nothing later; sinks keep a rank but pass nothing on; there is no 1/N
scaling and no convergence test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.operators.skew import hot_key_salts
from trellis.session import checkpoint_root

DAMPING = 0.85
ROUNDS = 20
# Rounds between checkpoints that cut the growing plan.
CHECKPOINT_EVERY = 5
# Links of one source that stay together; a source with more is cut into chunks.
LINKS_PER_CHUNK = 100_000


def distinct_edges(edges: DataFrame) -> DataFrame:
    """One row per distinct (src, dst) with the number of lines carrying it."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def adjacency(edges: DataFrame) -> DataFrame:
    """Distinct out-neighbours (sorted) and out-degree of every source node."""
    return edges.groupBy("src").agg(F.sort_array(F.collect_set("dst")).alias("neighbours")) \
        .withColumn("out_degree", F.size("neighbours").cast("int"))


def rank_contributions(edges: DataFrame, ranks: DataFrame | None = None) -> DataFrame:
    """Rank each distinct edge carries: the source's rank over its out-degree.

    Without ``ranks`` every source has rank 1.0 (the first round).
    """
    e = edges.select("src", "dst").distinct()
    deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    e = e.join(deg, "src")
    if ranks is None:
        return e.select("src", "dst", (F.lit(1.0) / F.col("_deg")).alias("contribution"))
    r = ranks.select(F.col("node").alias("src"), "rank")
    return e.join(r, "src").select("src", "dst", (F.col("rank") / F.col("_deg")).alias("contribution"))


def links_in_chunks(edges: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``src, chunk, dst, share`` per distinct edge, and ``src, _salts`` for every source cut into chunks.

    ``share`` is the part of the source's rank that the edge carries. A source with more
    than :data:`LINKS_PER_CHUNK` links is cut by destination. The links are hash-partitioned by
    source and chunk and checkpointed with that layout, so a join on both never moves them.
    If no source is cut, the second table is None and the layout goes by source alone.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select("src", "dst").distinct()
    degrees = e.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    chunks = hot_key_salts(degrees, ["src"], "degree", LINKS_PER_CHUNK)
    links = e.join(degrees, "src").join(chunks, "src", "left").select(
        "src", F.pmod(F.xxhash64("dst"), F.coalesce("_salts", F.lit(1))).cast("int").alias("chunk"),
        "dst", (F.lit(1.0) / F.col("degree")).alias("share"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if chunks.isEmpty():
        return links.repartition(parts, "src").checkpoint(), None
    return links.repartition(parts, "src", "chunk").checkpoint(), chunks


def pagerank(edges: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING,
             checkpoint_every: int = CHECKPOINT_EVERY) -> DataFrame:
    """Ranks after ``rounds`` source-seeded rounds; may be empty.

    Each round joins ranks to the prepared links and sums the contributions
    per destination; a source cut into chunks has its rank copied to each of
    them. The rank table is checkpointed every few rounds so the plan does not
    grow with the round count.
    """
    links, chunks = links_in_chunks(edges)
    ranks = links.select(F.col("src").alias("node")).distinct().withColumn("rank", F.lit(1.0))
    for i in range(1, rounds + 1):
        received, keys = ranks.withColumnRenamed("node", "src"), ["src"]
        if chunks is not None:
            received, keys = received.join(chunks, "src", "left").select(
                "src", "rank", F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1)).alias("chunk")), ["src", "chunk"]
        sent = links.join(received, keys).select("dst", (F.col("rank") * F.col("share")).alias("_c"))
        ranks = sent.groupBy(F.col("dst").alias("node")).agg(
            (F.lit(1.0 - damping) + F.lit(damping) * F.sum("_c")).alias("rank"))
        if i % checkpoint_every == 0 and i < rounds:
            ranks = ranks.checkpoint()
    return ranks
