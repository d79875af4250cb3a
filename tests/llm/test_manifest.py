"""Hash trees against a plain recursive version."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from trellis.llm.manifest import folded_root, inclusion_proofs, record_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves, fanout):
    """Root and, for each leaf, its list of (before, after)."""
    nodes, members, proofs = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        above, owners = [], []
        for start in range(0, len(nodes), fanout):
            run = nodes[start: start + fanout]
            for k in range(len(run)):
                for leaf in members[start + k]:
                    proofs[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(digest(*run))
            owners.append(sum(members[start: start + fanout], []))
        nodes, members = above, owners
    return nodes[0], proofs


@pytest.mark.parametrize("fanout, levels", [(2, 2), (3, 1), (2, 12)])
def test_proofs_equal_a_plain_tree(spark, fanout, levels):
    rng = random.Random(fanout)
    sizes = {None: 9, "a": 1, "b": 45, "é": 18, "Z": 4}
    rows = [(rng.choice([i, i, i, None, 7]), lang, digest(str(rng.randint(0, 30)))) for lang, n in sizes.items() for i in range(n)]
    got = inclusion_proofs(spark.createDataFrame(rows, "id bigint, lang string, leaf string").repartition(5), "leaf", "id", "lang", fanout, levels)
    want, tops = [], {}
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in order:
        own = sorted([r for r in rows if r[1] == lang], key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        tops[lang] = (own, *tree([r[2] for r in own], fanout))
    root, above = tree([tops[lang][1] for lang in order], fanout)
    for lang, upper in zip(order, above):
        own, subroot, proofs = tops[lang]
        want += [(*row, subroot, root, proof + upper) for row, proof in zip(own, proofs)]
    found = [(*r[:5], [tuple(p) for p in r.proof]) for r in got.collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert got.filter(folded_root(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0


def test_record_digest_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("a", None), ("a", "-"), ("a", ""), ("é", "b"), ("", "éb")], "x string, y string")
    got = [r[0] for r in rows.select(record_digest(F.col("x"), F.col("y"))).collect()]
    assert got == [digest("1:a", "-"), digest("1:a", "1:-"), digest("1:a", "0:"), digest("2:é", "1:b"), digest("0:", "3:éb")]


def test_single_rows_empty_tables_and_clashing_columns(spark):
    one = spark.createDataFrame([(1, "x", "old", "y" * 1_000_000)], "id bigint, leaf string, root string, text string")
    row = inclusion_proofs(one, "leaf", "id").first()
    assert (row.root, row.subroot, row.proof, len(row.text)) == ("x", "x", [], 1_000_000)
    assert inclusion_proofs(one.limit(0), "leaf", "id", "text").collect() == []
