"""Text jobs against SQL, brute-force hashing, and hand-made cases."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, data_dir
from tests.murmur3 import bucket
from trellis.functions import text as T
from trellis.plans import text as J

CASES = [
    (J.tokenize_sentences, J.TOKENIZE_SENTENCES_SQL),
    (J.regex_tokenize_sentences, J.REGEX_TOKENIZE_SENTENCES_SQL),
    (J.remove_stopwords, J.REMOVE_STOPWORDS_SQL),
    (J.sentence_trigrams, J.SENTENCE_TRIGRAMS_SQL),
    (J.trigram_frequencies, J.TRIGRAM_FREQUENCIES_SQL),
    (J.idf_weights_by_term, J.IDF_WEIGHTS_BY_TERM_SQL),
    (J.sentence_token_counts, J.SENTENCE_TOKEN_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_matches_sql(job(spark, d), sql, d, ["sentences"])


def _one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"x {kind}").select(expr("x").alias("y")).collect()[0].y


@pytest.mark.parametrize("text,tokens", [
    (" A  b\tC  ", ["", "a", "", "b", "c"]), ("", [""]), ("  ", []), ("Café x_1,über", ["café", "x_1,über"]),
    (None, None)])
def test_tokenize(spark, text, tokens):
    assert _one(spark, T.tokenize, text) == tokens


def test_regex_tokenize_splits_accents(spark):
    assert _one(spark, T.regex_tokenize, "Café x_1,über") == ["caf", "x_1", "ber"]


def test_remove_stopwords_keeps_case_order_repeats(spark):
    got = _one(spark, T.remove_stopwords, ["The", "Owl", "and", "the", "Owl", ""], "array<string>")
    assert got == ["Owl", "Owl", ""]
    assert len(T.ENGLISH_STOP_WORDS) == 181


@pytest.mark.parametrize("tokens,grams", [(["p", "q", "r", "s"], ["p q r", "q r s"]), (["p", "q"], []),
                                          ([], []), (None, None)])
def test_trigrams(spark, tokens, grams):
    assert _one(spark, lambda c: T.ngrams(c, 3), tokens, "array<string>") == grams


def _brute_tfidf(rows, tokenizer, n_buckets):
    n = len(rows)
    tf = {}
    for sid, sentence in rows:
        toks = tokenizer(sentence)
        if toks is None:
            continue
        c = Counter(bucket(t, n_buckets) for t in toks)
        for b, k in c.items():
            tf[(sid, b)] = float(k)
    df = Counter(b for (_, b) in tf)
    return {key: (v, v * math.log((n + 1) / (df[key[1]] + 1))) for key, v in tf.items()}


def _py_tokens(s):
    if s is None:
        return None
    if s == "":
        return [""]
    body = s.lower().rstrip(" \t\n\x0b\f\r")
    if body == "":
        return []
    import re
    return re.split(r"[ \t\n\x0b\f\r]", body)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tfidf_labelled_matches_brute_force(spark, folder):
    sentences = spark.read.parquet(f"{data_dir(folder)}/sentences.parquet")
    rows = [(r.sentence_id, r.sentence) for r in sentences.collect()]
    stop = set(T.ENGLISH_STOP_WORDS)

    def tok(s):
        t = _py_tokens(s)
        return None if t is None else [x for x in t if x.lower() not in stop]

    want = _brute_tfidf(rows, tok, 20)
    got = {(r.sentence_id, r.bucket): (r.tf, r.weight)
           for r in J.tfidf_labelled_sentences(spark, data_dir(folder)).collect()}
    assert got.keys() == want.keys()
    for k, (tf, w) in want.items():
        assert got[k][0] == tf and got[k][1] == pytest.approx(w, abs=2e-6)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_tfidf_raw_matches_brute_force(spark, folder):
    sentences = spark.read.parquet(f"{data_dir(folder)}/sentences.parquet")
    rows = [(r.sentence_id, r.sentence) for r in sentences.collect()]
    want = _brute_tfidf(rows, lambda s: None if s is None else s.split(" "), 1 << 20)
    got = {(r.sentence_id, r.bucket): (r.tf, r.weight)
           for r in J.tfidf_raw_sentences(spark, data_dir(folder)).collect()}
    assert got.keys() == want.keys()
    for k, (tf, w) in want.items():
        assert got[k][0] == tf and got[k][1] == pytest.approx(w, abs=2e-6)


def test_hashed_counts_sum_to_token_counts(spark):
    d = data_dir("odd")
    counts = J.hashed_term_counts(spark, d).groupBy("sentence_id").agg(F.sum("tf").alias("s"))
    sizes = J.remove_stopwords(spark, d).select("sentence_id", F.size("tokens").alias("k"))
    bad = counts.join(sizes, "sentence_id").where(F.col("s") != F.col("k")).count()
    assert bad == 0


def test_word_and_sentence_vectors(spark):
    d = data_dir("sf0.001")
    words = {r.word: r.vector for r in J.word_vectors(spark, d).collect()}
    again = {r.word: r.vector for r in J.word_vectors(spark, d).collect()}
    assert words == again
    assert all(len(v) == 3 and all(math.isfinite(x) for x in v) for v in words.values())
    sentences = spark.read.parquet(f"{d}/sentences.parquet").where("sentence IS NOT NULL")
    want_words = {r.word for r in J.regex_tokenize_sentences(spark, d).select(F.explode("tokens").alias("word"))
                  .distinct().collect()}
    assert set(words) == want_words
    vectors = J.sentence_vectors(spark, d)
    assert vectors.count() == sentences.count()
