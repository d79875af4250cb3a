"""Per-batch folders that make a replayed micro-batch harmless.

Batch ``k`` is written under ``root/batch=k/attempt=<id>``. A replay of a
batch whose attempt finished writes nothing; a replay after an unfinished
attempt writes a new attempt folder. Nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.sources.files import completed_attempt, list_dirs, new_attempt


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write a micro-batch's rows once for its batch id."""
    path = f"{root}/batch={batch_id}"
    if completed_attempt(df.sparkSession, path) is None:
        df.withColumn("batch", F.lit(batch_id).cast("int")).write.parquet(new_attempt(path))


def finished_batches(spark: SparkSession, root: str, before: int | None = None) -> dict[int, str]:
    """Finished batch ids under ``root`` (optionally only those before an id) and their folders."""
    out = {}
    for name in list_dirs(spark, root):
        if name.startswith("batch="):
            b = int(name.split("=", 1)[1])
            if before is None or b < before:
                done = completed_attempt(spark, f"{root}/{name}")
                if done:
                    out[b] = done
    return dict(sorted(out.items()))


def read_batches(spark: SparkSession, batches: dict[int, str], schema: str) -> DataFrame:
    """The rows of the given finished batches with a ``batch`` column; empty when there are none."""
    if not batches:
        return spark.createDataFrame([], schema + ", batch int")
    return spark.read.schema(schema + ", batch int").parquet(*batches.values())
