"""Finding every window of a fixed length that occurs more than once in a corpus.

A window's anchor is the k-gram with the least hash inside it, so equal windows
have equal anchors wherever they stand. Neighbouring windows with one anchor form
a segment. Only segments whose anchor occurs again anywhere are shuffled, grouped
by anchor, as hashes: equal segments are merged there. The texts are then read again
for the different ones of an anchor, and a resolver compares these symbol by symbol.
A very common passage has a different segment for each context it stands in, too many
for one task; the windows of such an anchor are spread over all tasks by their hashes
and counted there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.llm.filters import hash_filter, passes
from trellis.llm.words import _WORD_POWERS, longs, prefix_sums, sliding_min, span_hashes
from trellis.session import fresh_dir
from trellis.sources.tables import write_table

#: Splits a column of texts into (first row, symbols, offset of each text's first symbol and the end).
Symbols = Callable[[pa.Array], Iterator[tuple[int, np.ndarray, np.ndarray]]]
#: Yields, for each segment of one anchor, runs [from, to) of windows that other segments hold too.
Resolver = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

#: Different segments of one anchor that are compared in one task.
LARGEST_GROUP = 2000
#: Segments whose windows are hashed at once.
_SLICE = 500

RUNS = "array<struct<from: bigint, to: bigint>>"


def _content_sums(values: np.ndarray):
    codes = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
    return prefix_sums(codes ^ (codes >> np.uint64(29)), _WORD_POWERS)


def _segments(values: np.ndarray, offsets: np.ndarray, window: int, gram: int):
    """Start, number of windows, anchor hash and content hash of each segment."""
    sums, inverse = _content_sums(values)
    at = np.arange(max(0, len(values) - gram + 1))
    grams = span_hashes(sums, at, at + gram, inverse)
    low = np.uint64((1 << max(1, len(values).bit_length())) - 1)
    anchors = (sliding_min((grams & ~low) | at.astype(np.uint64), window - gram + 1) & low).astype(np.int64)
    left = np.repeat(offsets[1:], np.diff(offsets))[: len(anchors)] - np.arange(len(anchors))
    anchors = np.where(left >= window, anchors, -1)
    starts = np.flatnonzero(np.diff(anchors, prepend=-1) != 0)
    counts = np.diff(starts, append=len(anchors))
    starts, counts = starts[anchors[starts] >= 0], counts[anchors[starts] >= 0]
    return starts, counts, grams[anchors[starts]], span_hashes(sums, starts, starts + counts + window - 1, inverse)


def _windows(window: int):
    """A row for each window of each segment, with its hash and its place in the segment and in the document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, _SLICE) for b in batches for i in range(0, b.num_rows, _SLICE)):
            anchor, content, windows, data, doc_id, start = batch.columns
            counts = windows.to_numpy()
            sizes, joined = counts + window - 1, b"".join(data.to_pylist())
            values = np.frombuffer(joined, f"u{len(joined) // int(sizes.sum())}")
            owner = np.repeat(np.arange(len(counts)), counts)
            at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            sums, inverse = _content_sums(values)
            begin = (np.cumsum(sizes) - sizes)[owner] + at
            yield pa.RecordBatch.from_arrays(
                [anchor.take(pa.array(owner)), content.take(pa.array(owner)), pa.array(at), pa.array(longs(span_hashes(
                    sums, begin, begin + window, inverse))), doc_id.take(pa.array(owner)), pa.array(start.to_numpy()[owner] + at)],
                names=["anchor", "content", "at", "hash", "doc_id", "start"])

    return run


def _joined_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lists of windows as runs."""
    for batch in batches:
        runs = [runs_of(np.bincount(x) > 0) for x in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(runs, pa.list_(pa.struct(
            [("from", pa.int64()), ("to", pa.int64())])))], names=["anchor", "content", "runs"])


def _resolved_by_window(different: DataFrame, window: int, keep_first: bool) -> DataFrame:
    """What a resolver returns, with no group of an anchor's segments in one task."""
    kind, place = different.schema["first"].dataType["doc_id"].dataType.simpleString(), F.struct("doc_id", "start")
    windows = different.select("anchor", "content", "windows", "data", "first.doc_id", "first.start").mapInArrow(
        _windows(window), f"anchor bigint, content bigint, at bigint, hash bigint, doc_id {kind}, start bigint")
    # written, so that Spark can split the join where one window stands in very many segments
    known = write_table(windows.groupBy("anchor", "hash").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
                        .filter("copies > 1"), fresh_dir(different.sparkSession, "repeated-windows"))
    repeated = windows.join(known, ["anchor", "hash"])
    if keep_first:
        repeated = repeated.filter(place != F.col("first"))
    return repeated.groupBy("anchor", "content").agg(F.collect_list("at").alias("at")).mapInArrow(
        _joined_runs, f"anchor bigint, content bigint, runs {RUNS}")


def repeated_windows(docs: DataFrame, symbols: Symbols, window: int, gram: int, resolver: Resolver, keep_first: bool) -> DataFrame:
    """Return (doc_id, runs): runs [from, to) of starts of repeated windows, for documents that have any.

    With ``keep_first`` a window's first occurrence, by doc_id and start, is not
    among them.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, values, offsets in symbols(batch.column(0)):
                anchors, n = np.unique(_segments(values, offsets, window, gram)[2], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(longs(anchors)), pa.array(n)], names=["anchor", "n"])

    again = docs.select("text").mapInArrow(count, "anchor bigint, n bigint").groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1")
    wanted = spark.sparkContext.broadcast(hash_filter(again, F.col("anchor")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, offsets in symbols(batch.column(1)):
                found = _segments(values, offsets, window, gram)
                again = passes(wanted.value, found[2]) if len(found[2]) else np.zeros(0, bool)
                starts, counts, anchors, contents = (x[again] for x in found)
                owner = np.searchsorted(offsets, starts, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + owner)), pa.array(starts - offsets[owner]), pa.array(counts),
                     pa.array(longs(anchors)), pa.array(longs(contents))], names=["doc_id", "start", "windows", "anchor", "content"])

    segments = write_table(docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start bigint, windows bigint, anchor bigint, content bigint"), fresh_dir(spark, "segments"))
    place = F.struct("doc_id", "start")
    merged = segments.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.min("windows").alias("windows"), F.count("*").alias("copies"))
    several = merged.groupBy("anchor").agg(F.count("*").alias("different")).filter("different > 1")
    merged = write_table(merged.join(several, "anchor", "left").filter("different > 1 or copies > 1"), fresh_dir(spark, "merged-segments"))

    def read_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The symbols of a document's wanted segments."""
        for batch in batches:
            for first, values, offsets in symbols(batch.column(1)):
                lists = batch.column(2).slice(first, len(offsets) - 1)
                starts, windows, anchor, content, different = lists.flatten().flatten()
                owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                begin = starts.to_numpy() + offsets[owner]
                data = [values[a:b].tobytes() for a, b in zip(begin, begin + windows.to_numpy() + window - 1)]
                yield pa.RecordBatch.from_arrays(
                    [anchor, content, windows, different, pa.array(data, pa.binary()), batch.column(0).take(pa.array(first + owner)), starts],
                    names=["anchor", "content", "windows", "different", "data", "doc_id", "start"])

    places = merged.filter("different > 1").groupBy("first.doc_id").agg(
        F.collect_list(F.struct("first.start", "windows", "anchor", "content", "different")).alias("wanted"))
    contents = docs.select("doc_id", "text").join(places, "doc_id").select("doc_id", "text", "wanted").mapInArrow(
        read_again, f"anchor bigint, content bigint, windows bigint, different bigint, data binary, doc_id {kind}, start bigint")
    # each different segment once; written, so that the texts are shuffled for it only once
    contents = write_table(contents.withColumn("first", place).drop("doc_id", "start"), fresh_dir(spark, "different-segments"))
    resolved = (contents.filter(f"different <= {LARGEST_GROUP}").drop("different").repartition("anchor").sortWithinPartitions("anchor", "first")
                .drop("first").mapInArrow(resolver, f"anchor bigint, content bigint, runs {RUNS}"))
    large = contents.filter(f"different > {LARGEST_GROUP}")
    if not large.isEmpty():
        resolved = resolved.unionByName(_resolved_by_window(large, window, keep_first))
    # one row per different segment, written so that a segment with very many copies meets it in a single join that Spark can split
    decided = write_table(merged.drop("windows").join(resolved, ["anchor", "content"], "left"), fresh_dir(spark, "repeated-segments"))
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("from"), F.col("windows").alias("to")))
    everywhere = place != F.col("first") if keep_first else F.col("copies") > 1
    return (segments.join(decided, ["anchor", "content"])
            .select("doc_id", "start", F.explode(F.when(everywhere, whole).otherwise(F.col("runs"))).alias("run"))
            .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(
                (F.col("start") + F.col("run.from")).alias("from"), (F.col("start") + F.col("run.to")).alias("to")))).alias("runs")))


def whole_anchors(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Regroup rows sorted by anchor (column 0) so that no anchor is split, about ``limit`` rows a piece."""
    held: list[pa.RecordBatch] = []
    for batch in (b.slice(i, limit) for b in batches for i in range(0, b.num_rows, limit)):
        anchors = batch.column(0).to_numpy()
        last = int(np.searchsorted(anchors, anchors[-1]))
        if sum(b.num_rows for b in held) + last >= limit and (last or held[-1].column(0)[-1] != batch.column(0)[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held, batch = [], batch.slice(last)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def runs_of(flags: np.ndarray) -> list[dict]:
    """True stretches as [from, to)."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"from": int(a), "to": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def covered(runs: list[dict] | None, window: int, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a window that starts in one of the runs."""
    change = np.zeros(size + 1, np.int64)
    for run in runs or []:
        change[min(run["from"], size)] += 1
        change[min(run["to"] + window - 1, size)] -= 1
    return np.cumsum(change[:-1]) > 0
