"""Streaming jobs over a data folder: each table is read as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trellis.session import fresh_dir
from trellis.streaming.cooccurrence import stream_cooccurrence
from trellis.streaming.edges import stream_distinct_edges


def table_stream_source(data_dir: str, name: str) -> str:
    """A file-stream path that picks up the table's parquet file(s) in the folder."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def streaming_distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct edges with line counts, maintained by a checkpointed stream."""
    return stream_distinct_edges(spark, table_stream_source(data_dir, "link_lines"),
                                 fresh_dir(spark, "edge-stream"))


def streaming_cooccurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie pair counts maintained incrementally from a stream of rating lines."""
    return stream_cooccurrence(spark, table_stream_source(data_dir, "rating_lines"),
                               fresh_dir(spark, "cooccurrence-stream"))
