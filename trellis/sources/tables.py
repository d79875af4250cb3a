"""Loading the named parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; later projections prune the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer partitions than the session's parallelism.

    Raw text (rating lines, edge lines, pages, sentences) is parsed row by
    row with regular expressions; a table stored as one large row group
    scans as one task. Wide scans, the usual case for large inputs, are
    returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the table read back.

    Reading the written table back cuts the lineage, so later stages start
    from files rather than recomputing the plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
