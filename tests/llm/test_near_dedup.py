"""Near-duplicate groups and graph components against brute force over invented rows."""

import random
import re

from trellis.llm.components import connected_components
from trellis.llm.near_dedup import near_duplicate_groups, near_duplicates
from tests.conftest import data_dir


def components(nodes, edges):
    of = {n: n for n in nodes}

    def root(n):
        while of[n] != n:
            n = of[n]
        return n

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        of[b] = a
    return {n: root(n) for n in of}


def expected(docs, size, percent):
    sets = {}
    for doc_id, text in docs:
        w = [x for x in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if x]
        sets[doc_id] = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    ids = sorted(sets)
    edges = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:]
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c) for i, c in components(ids, edges).items()}


def test_components_equal_union_find(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(1, 50)]
    edges += [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(120)]
    want = components({n for a, b in edges if a != b for n in (a, b)}, [(a, b) for a, b in edges if a != b])
    got = connected_components(spark.createDataFrame(edges + [(None, 7), (500, 500)], "a long, b long"))
    assert {r.id: r.component for r in got.collect()} == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_equal_all_pairs(spark):
    rng = random.Random(11)
    fresh = lambda n: [f"w{rng.randint(0, 5000)}" for _ in range(n)]
    docs = [" ".join(fresh(rng.randint(0, 40))) for _ in range(40)]
    for size in (30, 90, 250):
        base = fresh(size)
        chain = base
        for _ in range(25):  # copies of one text, and a chain in which each text is close to the one before
            copy = list(base)
            copy[rng.randrange(size)] = "changed"
            docs.append(" ".join(copy))
            chain = chain[max(1, size // 40):] + fresh(max(1, size // 40))
            docs.append("  ".join(chain).upper())
    docs += [None, "", " \n", "one", "One", "one two", "ONE\ttwo", "one two three"] + docs[:3]
    rng.shuffle(docs)
    rows = list(enumerate(docs))
    got = near_duplicates(spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, id int").repartition(3), 3, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == expected(rows, 3, 85)


def test_rows_without_an_id_and_empty_tables(spark):
    odd = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (9, "a b c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(odd).collect()) == [(0, 0), (4, 4), (4, 4), (9, 4)]
    assert near_duplicates(odd.limit(0)).count() == 0


def test_documents_table(spark):
    rows = [tuple(r) for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(spark, data_dir("sf0.001")).collect()}
    assert got == expected(rows, 3, 85)
    assert any(i != c for i, (_, c) in got.items())
