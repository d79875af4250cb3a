"""Shared pieces of the jobs: table access, output folders and result rounding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from trellis.session import fresh_dir
from trellis.sources.tables import read_table, spread, write_table

# Tables of raw text whose rows are parsed one by one.
RAW_TEXT_TABLES = ("rating_lines", "link_lines", "web_pages", "sentences")

# Places kept when a job hands back floating-point results for comparison.
RESULT_PLACES = 12


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several named tables of a data folder; raw-text tables are spread over the cores."""
    return [spread(read_table(spark, data_dir, n)) if n in RAW_TEXT_TABLES else read_table(spark, data_dir, n)
            for n in names]


def round_results(df: DataFrame, places: int = RESULT_PLACES) -> DataFrame:
    """Round double columns and double arrays to ``places``; other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.round(c, places)
        elif isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, (DoubleType, FloatType)):
            c = F.transform(c, lambda x: F.round(x, places))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def keep(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back."""
    return write_table(df, fresh_dir(spark, name))
