"""Neighbour search against all distances."""

import numpy as np

from trellis.llm.nearest import nearest_vectors

COLUMNS = "vec_id bigint, embedding array<float>"


def exact(rows, own, query, k):
    near = {(float(np.sqrt(np.square(v.astype(float) - query.astype(float)).sum())), i) for i, v in rows if i != own}
    return sorted(near)[:k]


def search(spark, rows, asked, k=10):
    tables = [spark.createDataFrame([(i, v.tolist()) for i, v in part], COLUMNS) for part in (rows, asked)]
    found = {}
    for row in sorted(nearest_vectors(*tables, k).collect()):
        found.setdefault(row.query_id, []).append((row.score, row.vec_id))
        assert row.rank == len(found[row.query_id])
    return found


def test_most_true_neighbours_are_found_in_even_and_clustered_data(spark):
    rng = np.random.RandomState(3)
    even = rng.normal(size=(3000, 24))
    near = rng.normal(size=(1, 24)) + rng.normal(size=(2500, 24)) * 0.05
    alone = np.full((1, 24), 50.0)
    rows = list(enumerate(np.concatenate([even, near, alone]).astype(np.float32)))
    asked = rows[::60] + rows[-1:]
    found = search(spark, rows, asked)
    hits = 0
    for own, query in asked:
        want, got = exact(rows, own, query, 10), found[own]
        assert len(got) == 10 and got == sorted(got) and own not in [i for _, i in got]
        hits += len({i for _, i in want} & {i for _, i in got})
    assert hits >= 0.9 * 10 * len(asked)


def test_small_tables_ties_and_repeated_rows_are_exact(spark):
    rng = np.random.RandomState(4)
    rows = [(i, rng.randint(-1, 2, 4).astype(np.float32)) for i in range(30)]
    rows = [(i, v) for i, v in rows if v.any()]
    rows += rows[:8]
    found = search(spark, rows, rows[:9])
    for own, query in rows[:9]:
        assert found[own] == exact(rows, own, query, 10)
    assert [len(x) for x in search(spark, rows[:4], rows[:4]).values()] == [3] * 4


def test_odd_rows_take_no_part(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
            (7, [1.0]), (None, [1.0, 1.0]), (8, [1.0, 2.0]), (9, [])]
    table = spark.createDataFrame([(*r, 0.0) for r in rows], COLUMNS + ", score double")
    assert sorted(map(tuple, nearest_vectors(table, table).collect())) == [(1, 1, 8, 2.0), (8, 1, 1, 2.0)]
    assert nearest_vectors(table.limit(0), table).collect() == []
    assert nearest_vectors(table, table.limit(0)).collect() == []
