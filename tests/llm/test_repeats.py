"""Removed passages and strings against brute force, on invented rows and the documents table."""

import hashlib
import random
import re
from collections import Counter

import numpy as np

from trellis.llm import automaton_dedup, repeats, suffix_dedup
from trellis.llm.automaton_dedup import SuffixAutomaton, documents_without_old_passages
from trellis.llm.suffix_dedup import documents_without_repeats, suffix_order


def sha(data):
    return hashlib.sha256(data).hexdigest()


def by_bytes(docs):
    texts = {i: (t or "").encode() for i, t in docs}
    seen = Counter(t[i:i + 400] for t in texts.values() for i in range(len(t) - 399))
    out = {}
    for d, t in texts.items():
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 399):
            if seen[t[i:i + 400]] > 1:
                gone[i:i + 400] = True
        out[d] = (len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) > 0).sum()), sha(bytes(b for b, g in zip(t, gone) if not g)))
    return out


def by_words(docs):
    seen, out = set(), {}
    for d, t in sorted(docs):
        w = re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode())
        gone = np.zeros(len(w), bool)
        for i in range(len(w) - 19):
            if (key := tuple(w[i:i + 20])) in seen:
                gone[i:i + 20] = True
            seen.add(key)
        out[d] = (len(w), int(gone.sum()), sha(b" ".join(x for x, g in zip(w, gone) if not g)))
    return out


def test_suffix_order():
    rng = np.random.default_rng(1)
    for n in [0, 1, 2, 3, 4, 5, 6, 7, 30, 31, 32, 300]:
        for top in (1, 2, 5):
            text = rng.integers(1, top + 1, n)
            assert suffix_order(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def test_automaton_matches():
    rng = random.Random(2)
    known, automaton = [], SuffixAutomaton()
    for _ in range(12):
        text = [rng.randint(0, 2) for _ in range(25)]
        parts = {tuple(k[a:b]) for k in known for a in range(25) for b in range(a + 1, 26)}
        assert automaton.matches(text) == [max([n for n in range(i + 2) if tuple(text[i + 1 - n:i + 1]) in parts], default=0) for i in range(25)]
        known.append(text)
        automaton.add(text)


def test_invented_and_given_documents(spark, tmp_path):
    rng = random.Random(9)
    fresh = lambda n: " ".join(f"w{rng.randint(0, 3000)}é" for _ in range(n))
    passage = fresh(150)
    texts = [None, "", "same " * 400, "same " * 90, passage, passage.upper(), fresh(15), fresh(2000)]
    for _ in range(40):
        cut = rng.randint(0, 60)
        texts.append(fresh(rng.randint(0, 40)) + " " + passage[cut:cut + rng.randint(200, 900)] + "\n" + fresh(rng.randint(0, 40)))
    texts += [texts[7], texts[7].replace("w1", "v1", 3), passage * 3]
    rows = [(i * 7 % 101, t, 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    pairs = [(i, t) for i, t, _ in rows]
    assert {r[0]: tuple(r)[1:] for r in documents_without_repeats(spark, str(tmp_path)).collect()} == by_bytes(pairs)
    assert {r[0]: tuple(r)[1:] for r in documents_without_old_passages(spark, str(tmp_path)).collect()} == by_words(pairs)


def test_a_common_passage_is_not_resolved_in_one_task(spark, tmp_path, monkeypatch):
    def bounded(resolver):
        def run(batches):
            batches = list(batches)
            seen = Counter(a for b in batches for a in b.column(0).to_pylist())
            assert max(seen.values(), default=0) <= 5
            yield from resolver(iter(batches))
        return run

    monkeypatch.setattr(repeats, "LARGEST_GROUP", 5)
    monkeypatch.setattr(automaton_dedup, "_seen_before", bounded(automaton_dedup._seen_before))
    monkeypatch.setattr(suffix_dedup, "_shared", bounded(suffix_dedup._shared))
    rng = random.Random(3)
    fresh = lambda n: " ".join(f"w{rng.randint(0, 3000)}é" for _ in range(n))
    passage, other = fresh(120), fresh(120)
    pairs = [(i * 7 % 101, f"{fresh(rng.randint(0, 30))} {passage if i % 9 else other} {fresh(rng.randint(0, 3))} {fresh(30)}") for i in range(60)]
    spark.createDataFrame(pairs, "doc_id long, text string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    assert {r[0]: tuple(r)[1:] for r in documents_without_repeats(spark, str(tmp_path)).collect()} == by_bytes(pairs)
    assert {r[0]: tuple(r)[1:] for r in documents_without_old_passages(spark, str(tmp_path)).collect()} == by_words(pairs)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert documents_without_repeats(spark, str(tmp_path)).count() == 0
    assert documents_without_old_passages(spark, str(tmp_path)).count() == 0
