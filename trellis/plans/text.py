"""Text jobs over the labelled sentences table (``sentence_id, label, sentence``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.functions import text as T
from trellis.functions.text import explode_rows
from trellis.operators import text_features as X
from trellis.plans.common import keep, round_results, tables
from trellis.sources.text_files import read_corpus

# Hash buckets of the labelled TF-IDF job and of the raw one.
LABELLED_BUCKETS = 20
RAW_BUCKETS = 1 << 20
# Word2Vec settings of the embedding jobs.
VECTOR_SIZE = 3
WORD2VEC_SEED = 42


def _sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    (s,) = tables(spark, data_dir, "sentences")
    return s


def tokenize_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased white-space tokens of every sentence."""
    return _sentences(spark, data_dir).select("sentence_id", T.tokenize("sentence").alias("tokens"))


def regex_tokenize_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word tokens of every sentence."""
    return _sentences(spark, data_dir).select("sentence_id", T.regex_tokenize("sentence").alias("tokens"))


def _without_stopwords(s: DataFrame) -> DataFrame:
    return s.select("sentence_id", "label", T.remove_stopwords(T.tokenize("sentence")).alias("tokens"))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space tokens without English stop words."""
    return _without_stopwords(_sentences(spark, data_dir)).select("sentence_id", "tokens")


def sentence_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding word trigrams of every sentence."""
    tokens = _sentences(spark, data_dir).select("sentence_id", T.regex_tokenize("sentence").alias("tokens"))
    # Tokens are a column of their own so the n-gram lambda does not re-tokenise per position.
    return tokens.select("sentence_id", T.ngrams("tokens", 3).alias("grams"))


def trigram_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every trigram and the number of sentences containing it."""
    grams = sentence_trigrams(spark, data_dir)
    per_sentence = grams.select("sentence_id", explode_rows("grams").alias("gram")) \
        .where(F.col("gram").isNotNull()).groupBy("sentence_id", "gram").agg(F.count(F.lit(1)).alias("_k"))
    return per_sentence.groupBy("gram").agg(F.sum("_k").alias("n"), F.count(F.lit(1)).alias("n_sentences"))


def hashed_term_counts(spark: SparkSession, data_dir: str, num_features: int = LABELLED_BUCKETS) -> DataFrame:
    """Term counts per hash bucket after stop-word removal."""
    docs = _without_stopwords(_sentences(spark, data_dir))
    return X.hashed_term_counts(docs, ["sentence_id"], "tokens", num_features)


def idf_weights_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and IDF of every term after stop-word removal."""
    return round_results(X.document_frequencies(_without_stopwords(_sentences(spark, data_dir)), "tokens"))


def tfidf_labelled_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF over stop-word-free tokens in 20 hash buckets."""
    docs = _without_stopwords(_sentences(spark, data_dir))
    return round_results(X.tfidf(docs, ["sentence_id", "label"], "tokens", LABELLED_BUCKETS))


def tfidf_raw_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF over raw space-split tokens in 2^20 hash buckets."""
    docs = _sentences(spark, data_dir).select("sentence_id", T.space_split("sentence").alias("tokens"))
    return round_results(X.tfidf(docs, ["sentence_id"], "tokens", RAW_BUCKETS))


def tfidf_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF over stop-word-free tokens, keyed by the term, so that weights can be read back to words."""
    docs = _without_stopwords(_sentences(spark, data_dir))
    return round_results(X.term_weights(docs, ["sentence_id", "label"], "tokens"))


def corpus_tfidf(spark: SparkSession, path: str) -> DataFrame:
    """TF-IDF over text files with one document per line, split on single spaces.

    A line has no id, so equal lines share their rows: ``doc_key`` is the SHA-256
    of the line and ``n_lines`` says how often it stands in the files. The order of
    the lines and their spread over files don't matter.
    """
    lines = read_corpus(spark, path).groupBy(F.sha2("text", 256).alias("doc_key")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("text").alias("text"))
    docs = keep(spark, lines, "corpus-lines").withColumn("tokens", T.space_split("text"))
    return round_results(X.term_weights(docs, ["doc_key", "n_lines"], "tokens", copies="n_lines")).select(
        "doc_key", "term", "n_lines", "tf", "weight")


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts under the white-space and the word tokenisers."""
    return _sentences(spark, data_dir).select(
        "sentence_id", "label", T.token_count(T.tokenize("sentence")).alias("n_tokens"),
        T.token_count(T.regex_tokenize("sentence")).alias("n_word_tokens"))


def _word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sentences(spark, data_dir).where(F.col("sentence").isNotNull()).select(
        "sentence_id", T.regex_tokenize("sentence").alias("tokens"))


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-dimensional skip-gram vectors of every word."""
    return X.word_vectors(_word_tokens(spark, data_dir), "tokens", VECTOR_SIZE, seed=WORD2VEC_SEED)


def sentence_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean learned word vector of every non-null sentence."""
    docs = _word_tokens(spark, data_dir)
    vectors = X.word_vectors(docs, "tokens", VECTOR_SIZE, seed=WORD2VEC_SEED).checkpoint()
    return X.document_vectors(docs, "sentence_id", "tokens", vectors, VECTOR_SIZE)


# The same results in DuckDB SQL ----------------------------------------------

_STOP_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in T.ENGLISH_STOP_WORDS) + "]"

_TOKENS_SQL = r"""CASE WHEN sentence = '' THEN [''] WHEN regexp_replace(lower(sentence), '\s+$', '') = '' THEN []
  ELSE regexp_split_to_array(regexp_replace(lower(sentence), '\s+$', ''), '\s') END"""
_WORDS_SQL = "list_filter(regexp_split_to_array(lower(sentence), '[^A-Za-z0-9_]'), lambda x: x <> '')"
_NOSTOP_SQL = f"list_filter({_TOKENS_SQL}, lambda t: NOT list_contains({_STOP_SQL}, lower(t)))"

TOKENIZE_SENTENCES_SQL = f"SELECT sentence_id, {_TOKENS_SQL} AS tokens FROM sentences"
REGEX_TOKENIZE_SENTENCES_SQL = f"SELECT sentence_id, {_WORDS_SQL} AS tokens FROM sentences"
REMOVE_STOPWORDS_SQL = f"SELECT sentence_id, {_NOSTOP_SQL} AS tokens FROM sentences"
SENTENCE_TRIGRAMS_SQL = f"""
SELECT sentence_id, CASE WHEN w IS NULL THEN NULL WHEN len(w) < 3 THEN []
  ELSE list_transform(range(1, len(w) - 1), lambda i: array_to_string(w[i:i + 2], ' ')) END AS grams
FROM (SELECT sentence_id, {_WORDS_SQL} AS w FROM sentences)
"""
TRIGRAM_FREQUENCIES_SQL = f"""
WITH g AS (SELECT sentence_id, unnest(grams) AS gram FROM ({SENTENCE_TRIGRAMS_SQL}))
SELECT gram, count(*) AS n, count(DISTINCT sentence_id) AS n_sentences FROM g GROUP BY gram
"""
IDF_WEIGHTS_BY_TERM_SQL = f"""
WITH t AS (SELECT sentence_id, unnest(list_distinct({_NOSTOP_SQL})) AS term FROM sentences)
SELECT term, count(*) AS doc_freq,
  round(ln(((SELECT count(*) FROM sentences) + 1.0) / (count(*) + 1.0)), 6) AS idf
FROM t GROUP BY term
"""
SENTENCE_TOKEN_COUNTS_SQL = f"""
SELECT sentence_id, label, CAST(len({_TOKENS_SQL}) AS INTEGER) AS n_tokens,
  CAST(len({_WORDS_SQL}) AS INTEGER) AS n_word_tokens FROM sentences
"""
TFIDF_BY_TERM_SQL = f"""
WITH t AS (SELECT sentence_id, label, unnest({_NOSTOP_SQL}) AS term FROM sentences),
f AS (SELECT sentence_id, label, term, count(*) AS tf FROM t GROUP BY ALL)
SELECT sentence_id, label, term, CAST(tf AS DOUBLE) AS tf,
  tf * ln(((SELECT count(*) FROM sentences) + 1.0) / (count(*) OVER (PARTITION BY term) + 1.0)) AS weight
FROM f
"""
