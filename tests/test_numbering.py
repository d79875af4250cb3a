"""Row numbers and shuffled columns."""

from collections import defaultdict

from pyspark.sql import functions as F

from trellis.operators.numbering import number_rows, running_totals, shuffled_column


def test_numbers_follow_the_order(spark):
    rows = spark.createDataFrame([(i * 7919 % 501, "x") for i in range(501)], "v long, number string").repartition(7)
    got = number_rows(rows, F.col("v")).collect()
    assert sorted((r.v, r.number) for r in got) == [(i, i) for i in range(501)]
    assert number_rows(rows.limit(0), F.col("v")).collect() == []


def test_shuffled_columns_hold_their_old_values(spark):
    rows = [(i, i % 5, str(i)) for i in range(60)]
    numbered = number_rows(spark.createDataFrame(rows, "id long, value long, other string"), F.xxhash64("id"))
    found = defaultdict(list)
    for r in shuffled_column(numbered, "value", 4, 1).collect():
        assert r.other == str(r.id)
        found[r.repeat].append((r.id, r.value))
    assert sorted(found) == [1, 2, 3, 4]
    for pairs in found.values():
        assert sorted(i for i, _ in pairs) == list(range(60)) and sorted(v for _, v in pairs) == sorted(v for _, v, _ in rows)
        assert any(v != i % 5 for i, v in pairs)
    assert len({tuple(sorted(p)) for p in found.values()}) == 4
    assert shuffled_column(numbered.limit(0), "value", 2, 1).collect() == []


def test_running_totals_start_anew_in_each_group(spark):
    rows = [(g, v, (v * 7 + g) % 5) for g in range(3) for v in range(40 * g + 1)]
    got = running_totals(spark.createDataFrame(rows, "g long, v long, n long").repartition(6), "n", ["g"], "v").collect()
    assert sorted(map(tuple, got)) == [(g, v, n, sum(m for h, w, m in rows if h == g and w < v)) for g, v, n in rows]
