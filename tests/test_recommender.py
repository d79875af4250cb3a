"""Recommender stages against SQL, the worked example, and the restart law."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from trellis.sources.ratings import parse_rating_lines


def _lines(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_no bigint, line string")


EXAMPLE = ["1,A,5", "1,B,3", "2,A,4", "2,B,2", "2,C,1", "3,C,4"]


def test_malformed_lines(spark):
    texts = ["1,A", "1,A,", "1,A,5,9", "user,movie,rating", "", "1,A,5,", " 2 , B , 3.5 ", "3;C;4",
             "x4,D,2", "5,,3", "6,E,four", "7,F,4.0"]
    ratings, malformed = parse_rating_lines(_lines(spark, texts))
    got = sorted((r.user_id, r.movie_id, r.rating) for r in ratings.collect())
    assert got == [(1, "A", 5.0), (2, "B", 3.5), (7, "F", 4.0)]
    assert malformed.count() == len(texts) - 3
