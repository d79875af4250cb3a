"""Odd ids, numbers, fields and tags survive the text formats. All rows are made up for the test."""

from pyspark.sql import functions as F

from trellis.functions.time import parse_timestamp
from trellis.operators.links import extract_links
from trellis.sources.ratings import rating_line_fields


def test_rating_fields_are_trimmed_and_finite(spark):
    lines = spark.createDataFrame([(1, "5\t, \tm1 ,\v4.5"), (2, "5,m1," + "9" * 400)], "line_no long, line string")
    rows = {r.line_no: r for r in rating_line_fields(lines).collect()}
    assert (rows[1].user_id, rows[1].movie_id, rows[1].rating, rows[1].valid) == (5, "m1", 4.5, True) and not rows[2].valid


def test_links_of_odd_tags(spark):
    html = ('<a title="see href=evil now">x</a><a href=/q?x="1">y</a>'
            f'<a title="{"t" * 1_000_000}" href=\'/long\'>z</a>')
    assert [r.href for r in extract_links(spark.createDataFrame([("u", html)], "url string, html string")).orderBy("ordinal").collect()] == ['/q?x="1"', "/long"]


def test_trailing_line_break_is_no_timestamp(spark):
    assert spark.range(1).select(parse_timestamp(F.lit("2100-01-01 00:00:00\n"))).first()[0] is None
