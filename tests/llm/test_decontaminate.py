"""Benchmark overlap against a brute-force search over invented rows."""

import hashlib
import random
import re

from trellis.llm.decontaminate import benchmark_leaks, benchmark_overlap
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items):
    windows = {}
    for item_id, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1) if w else ():
            windows.setdefault(tuple(w[i:i + n]), set()).add(str(item_id))
    out = {}
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if (key := tuple(w[i:i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[key]
        out[doc_id] = (len(w), len(hit), sorted(found))
    return out


def test_overlap_equals_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["alpha", "Beta", "été", "x9", "da"]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([3, 7, 9, 10, 11, 25, 40, 4])]
    items += [(90, None), (91, ""), (92, "!!"), (5, items[5][1]), (93, items[6][1].upper())]
    docs = [(i, "; ".join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for i in range(60)]
    docs += [(100 + i, f"one {t} two\n{t}") for i, (_, t) in enumerate(items) if t]
    docs += [(200, None), (201, ""), (202, "\t \n"), (203, " ".join(rng.choices(vocabulary, k=30000)))]
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, span int").repartition(3)
    got = benchmark_overlap(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got.collect()} == expected(docs, items)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert benchmark_overlap(empty, items).count() == 0
    assert [tuple(r) for r in benchmark_overlap(one, items).collect()] == [(1, 2, 0, [])]


def test_documents_table(spark):
    docs = [tuple(r) for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(data_dir("sf0.001") + "/benchmark.parquet").select("item_id", "text").collect()]
    want = {d: (n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), hit > 0)
            for d, (n, hit, ids) in expected(docs, items).items()}
    got = benchmark_leaks(spark, data_dir("sf0.001")).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want
    assert any(r.contaminated for r in got)
