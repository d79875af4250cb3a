"""Plain-text and CSV exports: one document per line, and delimited tables with a header."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.functions.text import space_split


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """``text, tokens``: one document per line, split on single spaces with case and empty tokens kept."""
    return spark.read.text(path).select(F.col("value").alias("text"), space_split("value").alias("tokens"))


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A CSV export with a header; ``NA`` is missing, quotes escape with ``"``.

    Give ``schema`` for production reads; without it the types are inferred
    from a pass over the data.
    """
    reader = spark.read.option("header", True).option("nullValue", "NA").option("escape", '"')
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


def write_export(df: DataFrame, path: str) -> None:
    """Write CSV files with a header line from which :func:`read_export` gets every value back.

    A null is an empty field and an empty string is ``""``; quotes are doubled, and
    outer spaces, backslashes and line breaks stay as they are.
    """
    (df.write.option("header", True).option("escape", '"').option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read what :func:`write_export` wrote; a value that doesn't fit ``schema`` is an error.

    Values may hold line breaks, so a file is read by one task: large exports need several files.
    """
    # The parser puts this text into empty fields before it looks for nulls, so no value may equal it.
    missing = uuid.uuid4().hex
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
            .option("multiLine", True).option("escape", '"').option("nullValue", missing).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("lineSep", "\n").csv(path))
