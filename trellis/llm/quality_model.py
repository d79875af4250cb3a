"""Quality classifier learned from trusted positives and unlabelled text.

Unlabelled web text holds good and bad pages. With the share of good ones known,
the risk on bad pages is the risk of calling unlabelled text bad less that part
which good text adds; keeping this difference from falling below zero stops the
model from fitting noise (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.llm.language import held_out
from trellis.llm.words import SPACED, words_of
from trellis.session import fresh_dir
from trellis.sources.tables import read_table, write_table

#: About this many rows of each kind are learned from, chosen by a hash of their id.
TRAINING_ROWS = 20_000
BINS = 12
STEPS, RATE, DECAY = 400, 0.05, 1e-4

_BYTES = np.arange(256)
#: Kinds of bytes whose share of a text is a feature.
KINDS = {"upper": (_BYTES >= 65) & (_BYTES <= 90), "digit": (_BYTES >= 48) & (_BYTES <= 57),
         "symbol": np.isin(_BYTES, list(b"#*$%&|<>@^_=+~{}[]\\/")), "stop": np.isin(_BYTES, list(b".!?")),
         "mark": np.isin(_BYTES, list(b"!?")), "comma": np.isin(_BYTES, list(b",;:")), "line": _BYTES == 10, "wide": _BYTES >= 128}
FEATURES = ["words", "word_length", "new_words", "new_pairs", *KINDS]


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length, repetition and kinds of characters of each text."""
    for batch in batches:
        for words in words_of(batch.column(1), SPACED, fold_case=True):
            n, counts, who = len(words.offsets) - 1, np.diff(words.offsets), words.documents()
            some = np.maximum(counts, 1)

            def new(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
                keys = np.unique(owner.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16))
                return np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=n)

            inside = np.flatnonzero(words.left() >= 2)
            pairs = words.grams(2)
            borders = np.append(words.starts, len(words.data))[words.offsets]
            sizes = np.bincount(who, words.ends - words.starts, n)
            columns = [np.log1p(counts), sizes / some, new(words.hashes, who) / some,
                       new(pairs[inside], who[inside]) / np.maximum(counts - 1, 1)]
            for kind in KINDS.values():
                seen = np.concatenate([[0], np.cumsum(kind[words.data])])
                columns.append((seen[borders[1:]] - seen[borders[:-1]]) / some)
            values = np.stack(columns, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first, n), pa.FixedSizeListArray.from_arrays(
                pa.array(values.reshape(-1)), len(FEATURES)).cast(pa.list_(pa.float64()))], names=["doc_id", "features"])


@dataclass
class QualityModel:
    """A logistic model over the bins that each feature's value falls into."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float

    def binned(self, features: np.ndarray) -> np.ndarray:
        """One column per feature and edge: whether the value lies above the edge."""
        return (features[:, :, None] > self.edges[None]).reshape(len(features), -1).astype(np.float32)

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.binned(features) @ self.weights + self.bias)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative risk with logistic loss, by Adam on all rows.

    ``prior`` is the share of positives in the unlabelled rows. Without rows of
    either kind every score is the prior.
    """
    prior = min(0.99, max(0.01, prior))
    start = float(np.log(prior / (1 - prior)))
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros((len(FEATURES), BINS)), np.zeros(len(FEATURES) * BINS), start)
    # edges in the tails too: bad pages are few
    parts = np.array([0.005, 0.02, 0.05, 0.1, 0.2, 0.4, 0.6, 0.8, 0.9, 0.95, 0.98, 0.995])
    model = QualityModel(np.quantile(unlabelled, parts, axis=0).T, np.zeros(len(FEATURES) * BINS), start)
    p, u = model.binned(positive), model.binned(unlabelled)
    theta = np.append(model.weights, start)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        good, seen = (1 / (1 + np.exp(-(x @ theta[:-1] + theta[-1]))) for x in (p, u))
        on_bad = np.logaddexp(0, u @ theta[:-1] + theta[-1]).mean() - prior * np.logaddexp(0, p @ theta[:-1] + theta[-1]).mean()
        slope = lambda x, g: np.append(x.T @ g, g.sum()) / len(x)
        bad_slope = slope(u, seen) - prior * slope(p, good)
        gradient = prior * slope(p, good - 1) + bad_slope if on_bad >= 0 else -bad_slope
        gradient[:-1] += DECAY * theta[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        theta = theta - RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(model.edges, theta[:-1], float(theta[-1]))


def _scored(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.value.scores(features).astype(np.float64))],
                                             names=["doc_id", "score"])

    return run


def score_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every whole text by how likely it is to be labelled good.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (1 is good);
    other columns are ignored. About ``rows`` positives and as many unlabelled
    texts are learned from; the share of good texts is estimated from the labels.
    Returns a row for each row of ``docs``: doc_id and score, 0 to 1. Null texts
    score as empty ones. Only the model reaches the tasks; only the sample's
    features reach Spark's driver.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    measured = write_table(docs.select("doc_id", "text").mapInArrow(_measures, f"doc_id {kind}, features array<double>"),
                           fresh_dir(spark, "text-features"))
    marked = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    good, known = marked.agg(F.count(F.when(F.col("quality") == 1, 1)), F.count("*")).first()

    def sample(df: DataFrame, of: int) -> np.ndarray:
        share = min(1.0, rows / max(1, of))
        taken = df.filter(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) < share * (1 << 20)).select("features").toArrow()
        return taken["features"].combine_chunks().flatten().to_numpy().reshape(taken.num_rows, -1) if taken.num_rows else np.zeros((0, len(FEATURES)))

    positive = sample(measured.join(marked.filter("quality = 1"), "doc_id", "left_semi"), good)
    unlabelled = measured.join(labels.select("doc_id"), "doc_id", "left_anti")
    model = fit_positive_unlabelled(positive, sample(unlabelled, unlabelled.count()), good / known if known else 0.5)
    return measured.mapInArrow(_scored(spark.sparkContext.broadcast(model)), f"doc_id {kind}, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels of those that are not held out."""
    hidden = held_out(F.col("doc_id"))
    scored = score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels").filter(~hidden))
    return scored.select("doc_id", hidden.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
