"""Removal of word passages that occurred before, by suffix automata.

The reference of a passage is every earlier text. It is split into shards by
anchor (see ``repeats``), and each document's segments are streamed against the
automaton of their shard only, which holds all earlier segments that can match:
the length of the longest match ending at each word tells which windows are old.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trellis.llm.repeats import covered, repeated_windows, runs_of, whole_anchors
from trellis.llm.words import words_of
from trellis.sources.tables import read_table

WINDOW = 20
GRAM = 8


class SuffixAutomaton:
    """All substrings of the sequences added so far."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, link: int, following: dict) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, symbol: int, target: int) -> int:
        """The state after ``symbol`` from ``state`` with exactly one symbol more."""
        size = self.length[state] + 1
        if self.length[target] == size:
            return target
        copy = self._state(size, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def add(self, sequence: list[int]) -> None:
        last = 0
        for symbol in sequence:
            if symbol in self.next[last]:
                last = self._split(last, symbol, self.next[last][symbol])
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state >= 0 and symbol not in self.next[state]:
                self.next[state][symbol] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, symbol, self.next[state][symbol])
            last = new

    def matches(self, sequence: list[int]) -> list[int]:
        """For each position, the length of the longest known substring that ends there."""
        state, size, out = 0, 0, []
        for symbol in sequence:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if symbol in self.next[state]:
                state, size = self.next[state][symbol], size + 1
            out.append(size)
        return out


def _seen_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of each segment that an earlier segment of its anchor holds; rows come in order of first occurrence."""
    for table in whole_anchors(batches, 1000):
        anchor, automaton, runs = None, None, []
        for own, data in zip(table["anchor"].to_pylist(), table["data"]):
            if own != anchor:
                anchor, automaton = own, SuffixAutomaton()
            sequence = np.frombuffer(data.as_buffer(), np.uint64).tolist()
            runs.append(runs_of(np.array(automaton.matches(sequence)[WINDOW - 1:]) >= WINDOW))
            automaton.add(sequence)
        yield from pa.table([table["anchor"], table["content"], pa.array(runs, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])))],
                            names=["anchor", "content", "runs"]).to_batches()


def _word_symbols(texts: pa.Array):
    for words in words_of(texts):
        yield words.first, words.hashes, words.offsets


def _without_covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = batch.column(2)
        for words in words_of(batch.column(1)):
            data, rows = words.data.tobytes(), []
            for i, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
                gone = covered(runs[words.first + i].as_py(), WINDOW, b - a)
                kept = b" ".join([data[s:e] for s, e in zip(words.starts[a:b][~gone], words.ends[a:b][~gone])])
                rows.append((int(b - a), int(gone.sum()), kept))
            n, removed, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first, len(rows)), pa.array(n), pa.array(removed), pa.array(
                [k.decode("utf-8", "replace") for k in kept])], names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word in a run of ``WINDOW`` words that also starts earlier.

    Earlier means a smaller doc_id, or the same document and a smaller start.
    ``docs`` needs a unique doc_id and text; other columns are ignored. Returns a
    row per document: doc_id, n_words, n_removed and kept_text (the other words,
    joined by single spaces; empty for null and empty texts). Runs are judged on
    the input, not on what is left.
    """
    texts = docs.select("doc_id", "text")
    old = repeated_windows(texts, _word_symbols, WINDOW, GRAM, _seen_before, keep_first=True)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(old, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        _without_covered, f"doc_id {kind}, n_words bigint, n_removed bigint, kept_text string")


def documents_without_old_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document, as counts and a digest of the kept text."""
    left = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.selectExpr("doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256")
