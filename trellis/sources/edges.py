"""Parsing raw edge lines ``src dst``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.sources.ratings import WHITE_SPACE


def link_line_fields(lines: DataFrame, line_col: str = "line", line_no_col: str = "line_no") -> DataFrame:
    """``line_no, line, src, dst, valid`` for every raw edge line.

    A line is trimmed and split on runs of white space; the first two fields
    are the edge and further fields are ignored. Blank and one-field lines
    are not valid. No text is special, so a line starting with ``#`` is an edge.
    """
    fields = F.split(F.btrim(F.col(line_col), F.lit(WHITE_SPACE)), r"\s+", -1)
    parts = lines.select(F.col(line_no_col).alias("line_no"), F.col(line_col).alias("line"),
                         fields.alias("_f"))
    ok = F.coalesce((F.size("_f") >= F.lit(2)) & (F.get(F.col("_f"), 0) != F.lit("")), F.lit(False))
    return parts.select("line_no", "line", F.when(ok, F.get(F.col("_f"), 0)).alias("src"),
                        F.when(ok, F.get(F.col("_f"), 1)).alias("dst"), ok.alias("valid"))


def parse_link_lines(lines: DataFrame, line_col: str = "line",
                     line_no_col: str = "line_no") -> tuple[DataFrame, DataFrame]:
    """Split edge lines into ``line_no, src, dst`` and dropped ``line_no, line``."""
    fields = link_line_fields(lines, line_col, line_no_col)
    edges = fields.where(F.col("valid")).select("line_no", "src", "dst")
    dropped = fields.where(~F.col("valid")).select("line_no", "line")
    return edges, dropped
