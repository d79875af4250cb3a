"""Parsing raw rating lines ``user,movie,rating``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.functions.text import explode_rows

# A 64-bit integer user id and a finite decimal rating, as text.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# White-space characters trimmed from both ends of a line.
WHITE_SPACE = " \t\n\r\f\u000b"


def rating_line_fields(lines: DataFrame, line_col: str = "line", line_no_col: str = "line_no") -> DataFrame:
    """``line_no, line, user_id, movie_id, rating, valid`` for every raw line.

    A line is trimmed, loses trailing commas, and must then split on ``,``
    into exactly three fields: an integer user, a non-empty movie id (kept as
    trimmed text) and a finite decimal rating.
    """
    body = F.regexp_replace(F.btrim(F.col(line_col), F.lit(WHITE_SPACE)), r",+$", "")
    # One row from an array of one: a filter on the fields then reads them, instead of splitting the line again for each.
    parts = lines.select(F.col(line_no_col).alias("line_no"), F.col(line_col).alias("line"),
                         explode_rows(F.array(F.split(body, ",", -1))).alias("_f"))
    user, movie, rating = (F.btrim(F.get(F.col("_f"), i), F.lit(WHITE_SPACE)) for i in range(3))
    value = rating.try_cast("double")
    typed = parts.select(
        "line_no", "line",
        F.when(user.rlike(INTEGER_TEXT), user.try_cast("bigint")).alias("user_id"),
        F.when(movie != F.lit(""), movie).alias("movie_id"),
        F.when(rating.rlike(DECIMAL_TEXT) & (F.abs(value) < float("inf")), value).alias("rating"),
        (F.size("_f") == F.lit(3)).alias("_three"))
    ok = F.coalesce(F.col("_three") & F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
                    & F.col("rating").isNotNull(), F.lit(False))
    return typed.select("line_no", "line", "user_id", "movie_id", "rating", ok.alias("valid"))


def parse_rating_lines(lines: DataFrame, line_col: str = "line",
                       line_no_col: str = "line_no") -> tuple[DataFrame, DataFrame]:
    """Split raw lines into typed ratings and malformed lines.

    Returns ``(ratings, malformed)``: ``line_no, user_id, movie_id, rating``
    and ``line_no, line``.
    """
    fields = rating_line_fields(lines, line_col, line_no_col)
    ratings = fields.where(F.col("valid")).select("line_no", "user_id", "movie_id", "rating")
    malformed = fields.where(~F.col("valid")).select("line_no", "line")
    return ratings, malformed
