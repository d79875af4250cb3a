"""Search, page text and term weights against plain versions."""

import html
import math
import random
from collections import Counter

from tests.conftest import assert_matches_sql, data_dir
from trellis.plans import text


def best_pages(pages, terms, k):
    n, df = len(pages), Counter(t for tokens in pages.values() for t in set(tokens))
    scores = {url: sum(tokens.count(t) * math.log((n + 1) / (df[t] + 1)) for t in set(terms)) for url, tokens in pages.items()}
    ranked = sorted((-round(s, 9), url) for url, s in scores.items() if round(s, 9) > 0)
    return [url for _, url in ranked[:k]]


def test_weights_by_term(spark):
    for folder in ("sf0.001", "odd"):
        assert_matches_sql(text.tfidf_by_term(spark, data_dir(folder)), text.TFIDF_BY_TERM_SQL, data_dir(folder), ["sentences"])


def test_corpus_weights_count_equal_lines(spark, tmp_path):
    (tmp_path / "one.txt").write_text("a b\n\na b\n", "utf-8")
    (tmp_path / "two.txt").write_text("a  C\n", "utf-8")
    got = {(r.n_lines, r.term): (r.tf, round(r.weight, 9)) for r in text.corpus_tfidf(spark, str(tmp_path)).collect()}
    assert got == {(2, "a"): (1, round(math.log(5 / 4), 9)), (2, "b"): (1, round(math.log(5 / 3), 9)), (1, "a"): (1, round(math.log(5 / 4), 9)),
                   (1, "C"): (1, round(math.log(5 / 2), 9)), (1, ""): (1, round(math.log(5 / 3), 9))}
