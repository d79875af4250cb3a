"""Removal of byte strings that occur more than once, by suffix sorting.

Candidate strings are gathered by anchor (see ``repeats``). Each task then sorts
all suffixes of its share with the difference-cover algorithm: triples at two of
three positions are sorted and named, the names are sorted recursively, and the
remaining suffixes are merged in. Repeated strings are adjacent in this order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trellis.llm.repeats import covered, repeated_windows, runs_of, whole_anchors
from trellis.llm.words import byte_sums, span_hashes, text_slices
from trellis.sources.tables import read_table

WINDOW = 400
GRAM = 64
#: Segments sorted together; one holds 400 to 785 bytes.
_ROWS = 1000


def _names(*columns: np.ndarray) -> np.ndarray:
    """Ranks from 1 of the rows of some columns of small numbers, equal rows alike."""
    out = columns[0]
    for column in columns[1:]:
        out = np.unique(out * (int(column.max(initial=0)) + 1) + column, return_inverse=True)[1]
    return out + 1


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of an array of positive numbers, in lexicographic order."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    padded = np.concatenate([text.astype(np.int64), np.zeros(3, np.int64)])
    # a position just past the end keeps the two halves of the names apart
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.concatenate([ones, twos])
    names = _names(padded[sampled], padded[sampled + 1], padded[sampled + 2])
    order = np.argsort(names) if names.max() == len(names) else suffix_order(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sampled[order]] = np.arange(1, len(order) + 1)
    sampled = sampled[order]
    sampled = sampled[sampled < n]
    size = n + 3
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(padded[rest] * size + rank[rest + 1])]
    one, two = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    pair = _names(padded[:-1], padded[1:])
    before = (np.searchsorted(padded[one] * size + rank[one + 1], padded[rest] * size + rank[rest + 1])
              + np.searchsorted(pair[two] * size + rank[two + 2], pair[rest] * size + rank[rest + 2]))
    out, slots = np.empty(n, np.int64), np.arange(len(rest)) + before
    free = np.ones(n, bool)
    free[slots] = False
    out[slots], out[free] = rest, sampled
    return out


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of each segment that stand elsewhere in the segments of its anchor."""
    for table in whole_anchors(batches, _ROWS):
        parts = [x.as_py() for x in table["data"]]
        data = np.frombuffer(b"".join(parts), np.uint8)
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        inside = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data)) >= WINDOW
        order = suffix_order(data.astype(np.int64) + 1)
        order = order[inside[order]]
        sums, inverse = byte_sums(data)
        prefix = span_hashes(sums, order, order + WINDOW, inverse)
        same = prefix[1:] == prefix[:-1]
        flags = np.zeros(len(data), bool)
        flags[order[1:][same]] = flags[order[:-1][same]] = True
        runs = [runs_of(flags[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield from pa.table([table["anchor"], table["content"], pa.array(runs, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])))],
                            names=["anchor", "content", "runs"]).to_batches()


def _byte_symbols(texts: pa.Array):
    for first, run in text_slices(texts):
        yield first, np.frombuffer(b"".join(run), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in run])])


def _without_covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, run in text_slices(batch.column(1)):
            rows = []
            for i, text in enumerate(run):
                gone = covered(batch.column(2)[first + i].as_py(), WINDOW, len(text))
                rows.append((len(text), int(gone.sum()), len(runs_of(gone)), np.frombuffer(text, np.uint8)[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(run)), *map(pa.array, zip(*rows))],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Remove every byte in a string of ``WINDOW`` bytes that also starts anywhere else.

    ``docs`` needs a unique doc_id and text, read as UTF-8; other columns are
    ignored. Returns a row per document: doc_id, n_bytes, n_removed, n_spans
    (maximal removed runs) and kept (the other bytes, which may cut a character;
    empty for null and empty texts). Strings are judged on the input, not on what
    is left, and never cross documents.
    """
    texts = docs.select("doc_id", "text")
    repeated = repeated_windows(texts, _byte_symbols, WINDOW, GRAM, _shared, keep_first=False)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(repeated, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        _without_covered, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document, as counts and a digest of the kept bytes."""
    left = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return left.selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256")
