"""Movie co-occurrence counts kept current while rating lines arrive as a stream.

Per-user movie counts are the state: each micro-batch adds its counts
``d(u, m)`` as a new delta folder, and the pair counts change by
``d(a) * new(b) + old(a) * d(b)`` for every user in the batch, where ``old``
sums the user's earlier deltas and ``new = old + d``. Only users seen in the
batch are touched, and their pairs are added up in blocks. Both folders of a batch are keyed by its id and written
at most once, so a replayed batch counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.operators.pair_blocks import count_pairs
from trellis.operators.recommend import MOVIE_USERS_PER_TASK, USER_MOVIES_PER_TASK
from trellis.sources.ratings import parse_rating_lines
from trellis.streaming.sinks import finished_batches, read_batches, write_batch

LINE_SCHEMA = "line_no bigint, line string"
_COUNTS = "user_id bigint, movie_id string, c bigint"
_PAIRS = "movie_a string, movie_b string, n bigint"


def pair_increments(delta: DataFrame, old: DataFrame) -> DataFrame:
    """``movie_a, movie_b, n`` added to the pair counts by a batch of per-user counts."""
    return count_pairs(delta, USER_MOVIES_PER_TASK, MOVIE_USERS_PER_TASK, earlier=old).drop("row_n")


def process_batch(spark: SparkSession, lines: DataFrame, job_dir: str, batch_id: int) -> None:
    """Fold one micro-batch of raw lines into the state and the pair increments."""
    deltas, increments = f"{job_dir}/user_counts", f"{job_dir}/pair_increments"
    ratings, _ = parse_rating_lines(lines)
    delta = ratings.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("c"))
    write_batch(delta, deltas, batch_id)
    this = {b: p for b, p in finished_batches(spark, deltas).items() if b == batch_id}
    delta = read_batches(spark, this, _COUNTS).drop("batch")
    earlier = read_batches(spark, finished_batches(spark, deltas, before=batch_id), _COUNTS).drop("batch")
    write_batch(pair_increments(delta, earlier), increments, batch_id)


def current_pairs(spark: SparkSession, job_dir: str) -> DataFrame:
    """Pair counts over every finished batch."""
    increments = f"{job_dir}/pair_increments"
    batches = finished_batches(spark, increments)
    rows = read_batches(spark, batches, _PAIRS)
    if len(batches) == 1:  # a batch has one row per pair
        return rows.drop("batch")
    total = rows.groupBy("movie_a", "movie_b").agg(F.sum("n").cast("bigint").alias("n"))
    return total.where(F.col("n") > 0)


def stream_cooccurrence(spark: SparkSession, source: str, job_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the rating stream over everything available, then return the pair counts."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream
             .option("checkpointLocation", f"{job_dir}/checkpoint")
             .foreachBatch(lambda df, batch_id: process_batch(spark, df, job_dir, batch_id))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_pairs(spark, job_dir)
