"""Distinct edges kept current while edge lines arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.operators.relational import last_per_key
from trellis.sources.edges import parse_link_lines
from trellis.streaming.sinks import finished_batches, read_batches, write_batch

LINE_SCHEMA = "line_no bigint, line string"


def stream_distinct_edges(spark: SparkSession, source: str, job_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the edge stream over everything available, then return ``src, dst, n``.

    The running count per edge lives in the streaming state under
    ``job_dir/checkpoint``; each micro-batch writes only the edges it
    changed to ``job_dir/updates/batch=<id>``. A restart resumes from the
    checkpoint and a replayed batch is written at most once, so no line is
    counted twice. The current table is the latest update of every edge.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    edges, _ = parse_link_lines(reader.parquet(source))
    counts = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    updates = f"{job_dir}/updates"
    query = (counts.writeStream.outputMode("update")
             .option("checkpointLocation", f"{job_dir}/checkpoint")
             .foreachBatch(lambda df, batch_id: write_batch(df, updates, batch_id))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_edges(spark, updates)


def current_edges(spark: SparkSession, updates: str) -> DataFrame:
    """The latest count of every edge over the finished update batches."""
    rows = read_batches(spark, finished_batches(spark, updates), "src string, dst string, n bigint")
    return last_per_key(rows, ["src", "dst"], ["batch"]).select("src", "dst", "n")
