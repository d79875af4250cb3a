"""Streaming jobs equal their batch results, across batches, restarts and replays."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, data_dir, rows_of
from trellis.operators.graph import distinct_edges
from trellis.sources.edges import parse_link_lines
from trellis.streaming import edges as SE


def _split_into_files(spark, table, parts, folder):
    """Copy a table into ``parts`` parquet files, interleaving rows so users span files."""
    df = spark.read.parquet(table)
    for i in range(parts):
        df.where(F.pmod(F.col("line_no"), F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/part{i}")


def test_edges_across_batches_and_restart(spark):
    src = tempfile.mkdtemp(prefix="trellis-edge-src-")
    job = tempfile.mkdtemp(prefix="trellis-edge-job-")
    table = f"{data_dir('odd')}/link_lines.parquet"
    _split_into_files(spark, table, 3, src)
    SE.stream_distinct_edges(spark, f"{src}/part{{0}}/*.parquet", job, max_files_per_trigger=1)
    got = SE.stream_distinct_edges(spark, f"{src}/part*/*.parquet", job, max_files_per_trigger=1)
    edges, _ = parse_link_lines(spark.read.parquet(table))
    assert rows_of(got) == rows_of(distinct_edges(edges))
