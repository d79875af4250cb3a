"""Benchmark decontamination by winnowing.

Every benchmark item and every document is cut into k-grams of words, and each
window of consecutive k-grams keeps its minimum hash. A shared span of
``SPAN`` words covers a whole window in both texts, so both keep the same
fingerprint and no shared span is missed. Documents look their fingerprints up
in a bitmap of fixed size; only the survivors are joined with the benchmark,
where the span around each fingerprint is extended and compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trellis.llm.filters import hash_filters, passes
from trellis.llm.words import ALNUM, Words, longs, sliding_min, words_of
from trellis.session import fresh_dir
from trellis.sources.tables import read_table, write_table

SPAN = 10
GRAM = 5


def _fingerprints(words: Words, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the k-grams that are the minimum of some window within one document.

    Spans below ``SPAN`` words are their own k-gram.
    """
    k = GRAM if span == SPAN else span
    width = span - k + 1
    grams = words.grams(k)
    least = sliding_min(grams, width)
    if not len(least):
        return np.zeros(0, np.int64), grams[:0]
    least = np.where(words.left()[: len(least)] >= span, least, np.uint64(0))
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    highest = ~sliding_min(~padded, width)
    starts = np.flatnonzero((grams == highest) & (highest > 0))
    return starts, grams[starts]


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of each item as (item_id, span, hash, fingerprint or null)."""
    for batch in batches:
        for words in words_of(batch.column(1), ALNUM, fold_case=True):
            counts = np.diff(words.offsets)
            for span in np.unique(np.minimum(counts[counts > 0], SPAN)):
                own = counts >= SPAN if span == SPAN else counts == span
                who = words.documents()
                windows = words.grams(span)
                at = np.flatnonzero(own[who[: len(windows)]] & (words.left()[: len(windows)] >= span))
                prints, hashes = _fingerprints(words, span)
                keep = own[who[prints]]
                ids = batch.column(0).take(pa.array(words.first + np.concatenate([who[at], who[prints[keep]]])))
                n, m = len(at), int(keep.sum())
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(np.full(n + m, span), pa.int32()),
                    pa.array(np.concatenate([longs(windows[at]), longs(hashes[keep])])),
                    pa.array(np.arange(n + m) >= n)], names=["item_id", "span", "hash", "fingerprint"])


def _scan(filters):
    """Word counts of documents, and the spans around fingerprints that pass the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("span", pa.int32()), ("hash", pa.int64())]))
        for batch in batches:
            for words in words_of(batch.column(1), ALNUM, fold_case=True):
                found = []
                for span, bits in filters.value.items():
                    starts, hashes = _fingerprints(words, span)
                    hit = starts[passes(bits, hashes)]
                    reach = span - (GRAM if span == SPAN else span) + 1
                    at = np.unique(hit[:, None] - np.arange(reach)[None, :])
                    at = at[(at >= 0) & (at < len(words.hashes) - span + 1)]
                    at = at[words.left()[at] >= span]
                    if len(at):
                        found.append((at, np.full(len(at), span), longs(words.grams(span)[at])))
                n = len(words.offsets) - 1
                at, spans, hashes = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
                who = np.searchsorted(words.offsets, at, "right") - 1
                order = np.argsort(who, kind="stable")
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(who[order], np.arange(n + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array((at - words.offsets[who])[order]), pa.array(spans[order], pa.int32()),
                                                pa.array(hashes[order])], fields=list(kind.value_type)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first, n), pa.array(np.diff(words.offsets)), lists],
                    names=["doc_id", "n_words", "spans"])

    return run


def benchmark_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Find the words of documents that lie in spans shared with benchmark items.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are
    ignored. Words are runs of digits, letters and non-ASCII characters, A-Z
    lower-cased. A span is ``SPAN`` consecutive item words, or the whole item if
    it is shorter. Returns a row per document: doc_id, n_words, n_hit (words
    inside any occurrence of a span) and item_ids (sorted strings, empty without
    a hit). Null and empty texts have no words and no hits; an item without words
    matches nothing; repeated item rows count once.
    """
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    rows = write_table(items.select("item_id", "text").mapInArrow(
        _item_rows, f"item_id {kind}, span int, hash bigint, fingerprint boolean"), fresh_dir(spark, "item-spans"))
    filters = spark.sparkContext.broadcast(
        hash_filters(rows.filter("fingerprint"), F.col("hash"), F.col("span")))
    scanned = write_table(docs.select("doc_id", "text").mapInArrow(
        _scan(filters), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, "
                        "spans array<struct<start: bigint, span: int, hash: bigint>>"), fresh_dir(spark, "document-spans"))
    known = rows.filter("not fingerprint").select("span", "hash", F.col("item_id").cast("string").alias("item_id")).distinct()
    hits = (scanned.select("doc_id", F.inline("spans"))
            .join(known.select("span", "hash").distinct(), ["span", "hash"], "left_semi"))
    before = Window.partitionBy("doc_id").orderBy("start", "span").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("span")
    covered = (hits.select("doc_id", "start", end.alias("end"), F.coalesce(F.max(end).over(before), F.lit(0)).alias("reached"))
               .groupBy("doc_id").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "reached"))).alias("n_hit")))
    named = (hits.select("doc_id", "span", "hash").distinct().join(known, ["span", "hash"])
             .groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    return (scanned.select("doc_id", "n_words").join(covered, "doc_id", "left").join(named, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark items it shares spans with, as counts and a digest of their ids."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
