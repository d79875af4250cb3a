"""Language identification of mixed texts.

Letters outside a language's scripts rule it out, letter trigrams score every
word for the remaining ones, and a Viterbi path with a price on each change of
language labels the words, so that a text falls into few spans of one language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.llm.words import SPACED, Words, words_of
from trellis.sources.tables import read_table

#: About this many labelled texts are learned from, chosen by a hash of their id.
TRAINING_TEXTS = 20_000
BUCKETS = 1 << 15
SWITCH = 20.0
UNKNOWN = "und"
#: Word scores held at once while paths are searched.
_SCORES = 4_000_000

#: Code point ranges of scripts; 0 is none of them.
SCRIPTS = ((0x41, 0x5A, 1), (0x61, 0x7A, 1), (0xC0, 0x24F, 1), (0x1E00, 0x1EFF, 1),  # Latin
           (0x370, 0x3FF, 2), (0x1F00, 0x1FFF, 2),  # Greek
           (0x400, 0x52F, 3),  # Cyrillic
           (0x530, 0x58F, 4), (0x590, 0x5FF, 5), (0x600, 0x77F, 6),  # Armenian, Hebrew, Arabic
           (0x900, 0x97F, 7), (0x980, 0x9FF, 8), (0xE00, 0xE7F, 9),  # Devanagari, Bengali, Thai
           (0x10A0, 0x10FF, 10), (0xAC00, 0xD7AF, 11), (0x1100, 0x11FF, 11),  # Georgian, Hangul
           (0x3040, 0x30FF, 12), (0x3400, 0x9FFF, 13))  # Kana, Han
N_SCRIPTS = 14


def _script_table() -> np.ndarray:
    """Script by the first two bytes of a UTF-8 character, which fix a block of at most 64 code points."""
    table = np.zeros(1 << 16, np.uint8)
    for low, high, script in SCRIPTS:
        for point in {*range(low, high + 1, 64), high} if low > 127 else range(low, high + 1):
            lead = chr(point).encode()[:2]
            table[lead[0] << 8 | lead[1] if len(lead) > 1 else slice(lead[0] << 8, (lead[0] << 8) + 256)] = script
    return table


_SCRIPT_OF = _script_table()
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[~SPACED] = 32


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Trigram bucket of each byte, ``BUCKETS`` between words; script of each word."""
    b = _LOWER[words.data]
    grams = np.full(len(b), BUCKETS, np.int64)
    code = (b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]) * np.uint32(2654435761)
    grams[1:-1] = np.where(b[1:-1] == 32, BUCKETS, code >> np.uint32(17))
    scripts = _SCRIPT_OF[words.data[:-1].astype(np.int64) << 8 | words.data[1:]]
    return grams, np.maximum.reduceat(np.append(scripts, 0), words.starts) if len(words.starts) else scripts[:0]


@dataclass
class LanguageModel:
    names: list[str]
    scores: np.ndarray  #: log probability by trigram bucket and language, 0 in the last row
    scripts: np.ndarray  #: 0 where a script occurs in a language, a large penalty elsewhere

    def word_scores(self, words: Words) -> np.ndarray:
        if not len(words.starts):
            return np.zeros((0, len(self.names)), np.float32)
        grams, scripts = _features(words)
        return np.add.reduceat(self.scores[grams], words.starts, 0) + self.scripts[scripts]


def _training_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram buckets, and after them scripts, counted by language."""
    for batch in batches:
        languages = np.array(batch.column(0).to_pylist(), object)
        for words in words_of(batch.column(1), SPACED):
            grams, scripts = _features(words)
            owner = np.searchsorted(words.starts[words.offsets[:-1].clip(max=max(0, len(words.starts) - 1))], np.arange(len(grams)), "right") - 1 \
                if len(words.starts) else np.zeros(len(grams), np.int64)
            own = languages[words.first: words.first + len(words.offsets) - 1]
            for name in set(own):
                mine = own == name
                counts = np.concatenate([np.bincount(grams[mine[owner]], minlength=BUCKETS + 1)[:BUCKETS],
                                         np.bincount(scripts[mine[words.documents()]], minlength=N_SCRIPTS)])
                at = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(counts[at])],
                                                 names=["lang", "feature", "n"])


def learn_languages(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Count trigrams and scripts of about ``texts`` rows of (doc_id, lang, text); null labels are left out.

    The counts that reach Spark's driver are bounded by languages times buckets.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    share = min(1.0, texts / max(1, labelled.count()))
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = (chosen.select("lang", "text").mapInArrow(_training_counts, "lang string, feature bigint, n bigint")
            .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(rows["lang"].to_pylist()))
    counts = np.zeros((BUCKETS + N_SCRIPTS, len(names)))
    counts[rows["feature"].to_numpy(), np.searchsorted(names, rows["lang"].to_pylist()) if names else []] = rows["n"].to_numpy()
    grams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    scores = np.vstack([np.log(grams / grams.sum(0)), np.zeros((1, len(names)))])
    unused = scripts < 0.01 * scripts.sum(0)
    unused[0] = False  # words without letters
    unused[unused.all(1)] = False  # a script of no language says nothing
    return LanguageModel(names, scores.astype(np.float32), np.where(unused, -1e4, 0).astype(np.float32))


def best_paths(scores: np.ndarray, offsets: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Language of every word on the best path through its text, all texts in step with each other."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = offsets[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    came = np.empty(scores.shape, np.uint8 if scores.shape[1] < 256 else np.int32)
    total = np.zeros((len(lengths), scores.shape[1]), np.float64)
    own = np.arange(scores.shape[1])
    for t, n in enumerate(active):
        at, now = first[:n] + t, total[:n]
        top = now.argmax(1)
        change = now.max(1)[:, None] - switch
        came[at] = np.where(now >= change, own, top[:, None])
        total[:n] = np.maximum(now, change) + scores[at]
    labels, state = np.zeros(len(scores), np.int64), total.argmax(1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        labels[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return labels


def _label(model):
    span = pa.struct([("lang", pa.string()), ("start", pa.int64()), ("words", pa.int64())])

    def labelled(keys: pa.Array, letters: np.ndarray, scores: np.ndarray, sizes: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        names, n = model.value.names, len(offsets) - 1
        labels = best_paths(scores, offsets)
        owner = np.repeat(np.arange(n), np.diff(offsets))
        weight = np.bincount(owner * len(names) + labels, sizes, n * len(names)).reshape(n, -1)
        best, known = weight.argmax(1), letters & (np.diff(offsets) > 0)
        starts = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
        starts = starts[known[owner[starts]]]
        ends = np.append(starts[1:], len(labels))
        ends = np.minimum(ends, offsets[owner[starts] + 1])
        spans = pa.StructArray.from_arrays([pa.array([names[i] for i in labels[starts]], pa.string()),
                                            pa.array(starts - offsets[owner[starts]]), pa.array(ends - starts)], fields=list(span))
        return pa.RecordBatch.from_arrays([
            keys, pa.array([names[i] if k else UNKNOWN for i, k in zip(best, known)], pa.string()),
            pa.array(np.where(known, weight.max(1) / np.maximum(1, weight.sum(1)), 0.0)),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[starts], np.arange(n + 1)), pa.int32()), spans)],
            names=["doc_id", "lang_pred", "score", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = batch.column(2).fill_null(False).to_numpy(zero_copy_only=False)
            held, scored = [], 0

            def flush() -> pa.RecordBatch:
                first, last = held[0][0], held[-1][0] + len(held[-1][3]) - 1
                shifts = np.cumsum([0] + [len(x[1]) for x in held])
                offsets = np.concatenate([x[3][:-1] + s for x, s in zip(held, shifts)] + [shifts[-1:]])
                return labelled(batch.column(0).slice(first, last - first), letters[first:last],
                                np.concatenate([x[1] for x in held]), np.concatenate([x[2] for x in held]), offsets)

            for words in words_of(batch.column(1), SPACED):
                scores = model.value.word_scores(words)
                held.append((words.first, scores, words.ends - words.starts, words.offsets))
                scored += scores.size
                if scored >= _SCORES:
                    yield flush()
                    held, scored = [], 0
            if held:
                yield flush()

    return run


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label every whole text.

    ``docs`` needs doc_id and text; other columns are ignored. Returns a row for
    each row of ``docs``: doc_id, lang_pred (the language of most bytes of its
    words), score (their share of the text's words, 0 to 1) and spans (runs of words
    in one language: lang, number of the first word, number of words). Texts that
    are null or have no letter are ``und`` with score 0 and no spans, and so is
    every text if the model knows no language.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    if not model.names:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.array().cast("array<struct<lang:string,start:bigint,words:bigint>>").alias("spans"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text", F.col("text").rlike(r"\p{L}").alias("letters")).mapInArrow(
        _label(shared), f"doc_id {kind}, lang_pred string, score double, spans array<struct<lang: string, start: bigint, words: bigint>>")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, which no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_languages(docs.filter(~held_out(F.col("doc_id"))).select("doc_id", "lang", "text"))
    return identify_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")
