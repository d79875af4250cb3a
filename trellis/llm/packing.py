"""Packing documents into training sequences next to their lexical neighbours.

Every task cuts its stream of documents into shards and builds a BM25 inverted
index for each. A window opens with a seed document; the index returns its
nearest unused neighbours, which fill the window. The last one is cut at the
window's end and its rest is the next seed, so only the last windows of a shard
can be short, and those are cut at powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from trellis.llm.words import SPACED, Words, mix, release_memory, words_of
from trellis.sources.tables import read_table

WINDOW = 4096
END = 2
#: Tokens of one shard; bounds a task's memory and sets how far neighbours are looked for.
SHARD_TOKENS = 4_000_000
#: The seed's terms of highest weight that are looked up.
QUERY_TERMS = 32
_SATURATION, _LENGTH_SHARE = 1.2, 0.75
#: Words that a task remembers the ids of, and new ones that are encoded at once.
_CACHED_WORDS, _NEW_WORDS = 1_000_000, 10_000

PIECES = ("start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint")


class WordTokenizer:
    """Token ids of whole texts, where each distinct word is encoded once.

    Holds for tokenizers that drop white space and ignore case, since no token
    then depends on another word. The cache is emptied when it holds
    ``_CACHED_WORDS`` words.
    """

    _MARK = b"\x01"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        (self.mark,) = self._encode(self._MARK)
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.starts = self.counts = np.zeros(0, np.int64)

    def _encode(self, text: bytes) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast([text.decode("utf-8", "replace")], add_special_tokens=False)
        return np.array(encoding.ids, np.int32)

    def _hashes(self, words: Words) -> np.ndarray:
        """Hashes without regard to case, but for words that hold one of the tokenizer's special tokens."""
        data, at = words.data.tobytes(), []
        for token in self.special:
            found = data.find(token)
            while found >= 0:
                at.append(found)
                found = data.find(token, found + 1)
        if not at:
            return words.hashes
        hashes, special = words.hashes.copy(), np.unique(np.searchsorted(words.starts, at, "right") - 1)
        hashes[special] = [int.from_bytes(blake2b(data[a:b], digest_size=8).digest(), "little")
                           for a, b in zip(words.starts[special], words.ends[special])]
        return hashes

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Encode new words in one text, with a mark of its own after each; ``hashes`` are sorted."""
        odd = [i for i, word in enumerate(words) if self._MARK in word]
        parts = [self._encode(words[i]) for i in odd]
        for i in odd:
            words[i] = b""
        ids = self._encode(b" \x01 ".join(words) + b" \x01")
        ends = np.flatnonzero(ids == self.mark)
        counts = np.diff(ends, prepend=-1) - 1
        starts = ends - counts
        if odd:
            counts[odd] = [len(p) for p in parts]
            starts[odd] = len(ids) + np.cumsum(counts[odd]) - counts[odd]
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.counts = np.insert(self.hashes, at, hashes), np.insert(self.counts, at, counts)
        self.starts = np.insert(self.starts, at, starts + len(self.ids))
        self.ids = np.concatenate([self.ids, ids, *parts])

    def encode(self, words: Words) -> list[np.ndarray]:
        """Ids of each document of the slice, with ``END`` after the last."""
        if len(self.hashes) > _CACHED_WORDS:
            self._clear()
        hashes, first, place = np.unique(self._hashes(words), return_index=True, return_inverse=True)
        new = np.flatnonzero(np.searchsorted(self.hashes, hashes, "right") == np.searchsorted(self.hashes, hashes))
        for part in (new[i: i + _NEW_WORDS] for i in range(0, len(new), _NEW_WORDS)):
            places = zip(words.starts[first[part]].tolist(), words.ends[first[part]].tolist())
            self._learn(hashes[part], [words.data[a:b].tobytes() for a, b in places])
        at = np.searchsorted(self.hashes, hashes)[place]
        starts, counts = self.starts[at], self.counts[at]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(starts - ends[:-1], counts) + np.arange(ends[-1])]
        borders = ends[words.offsets]
        return [np.append(ids[a:b], np.int32(END)) for a, b in zip(borders[:-1], borders[1:])]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept with its bounded cache while the Python worker lives."""
    return WordTokenizer(path)


class Neighbours:
    """BM25 index over the documents of one shard."""

    def __init__(self, terms: list[np.ndarray]):
        counts = np.array([len(t) for t in terms])
        self.size = n = len(terms)
        # a term's hash and its document in one number, so that a plain sort groups both; a shard has fewer than 2**24 documents
        keys = mix(np.concatenate([*terms, np.zeros(0, np.uint64)])) >> np.uint64(24) << np.uint64(24)
        keys |= np.repeat(np.arange(n, dtype=np.uint64), counts)
        keys.sort()
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        pairs, frequency = keys[first], np.diff(first, append=len(keys)).astype(np.float32)
        del keys, first
        self.docs, hashes = (pairs & np.uint64((1 << 24) - 1)).astype(np.int32), pairs >> np.uint64(24)
        self.bounds = np.append(np.flatnonzero(np.diff(hashes, prepend=~hashes[:1])), len(pairs))
        del pairs, hashes
        spread = np.diff(self.bounds)
        term = np.repeat(np.arange(len(spread), dtype=np.int32), spread)
        idf = np.log1p((n - spread + 0.5) / (spread + 0.5)).astype(np.float32)
        length = (1 - _LENGTH_SHARE + _LENGTH_SHARE * counts / max(1.0, counts.mean())).astype(np.float32)
        self.weights = idf[term] * frequency * (_SATURATION + 1) / (frequency + _SATURATION * length[self.docs])
        shared = np.flatnonzero(spread[term] > 1)  # terms of one document have no neighbours
        order = shared[np.lexsort((-self.weights[shared], self.docs[shared]))]
        self.own, self.own_bounds = term[order], np.searchsorted(self.docs[order], np.arange(n + 1))

    def ranked(self, seed: int, free: np.ndarray) -> np.ndarray:
        """Free documents that share terms with the seed, best first, ties by position."""
        terms = self.own[self.own_bounds[seed]: self.own_bounds[seed + 1]][:QUERY_TERMS]
        if not len(terms):
            return terms
        at = np.concatenate([np.arange(self.bounds[t], self.bounds[t + 1]) for t in terms])
        scores = np.bincount(self.docs[at], self.weights[at], self.size) * free
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


def pack_shard(sizes: np.ndarray, terms: list[np.ndarray], window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token of the shard once."""
    index, free = Neighbours(terms), np.ones(len(sizes), bool)
    left, cursor, queue = int(sizes.sum()), 0, iter(())
    pieces, sequence, offset, doc, start = [], 0, 0, -1, 0
    room = min(window, 1 << max(0, left.bit_length() - 1)) if left else 0
    while left:
        if doc < 0:  # next neighbour of the window's seed, else a new seed
            doc, start = next((int(d) for d in queue if free[d]), -1), 0
            if doc < 0:
                while not free[cursor]:
                    cursor += 1
                doc = cursor
                free[doc] = False
                queue = iter(index.ranked(doc, free))
            free[doc] = False
        length = min(room - offset, int(sizes[doc]) - start)
        pieces.append((doc, start, length, sequence, offset))
        start, offset, left = start + length, offset + length, left - length
        if offset == room:
            sequence, offset, room = sequence + 1, 0, min(window, 1 << max(0, left.bit_length() - 1))
            if start < sizes[doc]:
                queue = iter(index.ranked(doc, free)) if sizes[doc] - start < room else iter(())
        if start == sizes[doc]:
            doc = -1
    return pieces


def _packed(path: str, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, names = word_tokenizer(path), None
        ids, terms, keys, sequence = [], [], [], TaskContext.get().partitionId() << 32

        def flush() -> pa.RecordBatch:
            nonlocal ids, terms, keys, sequence
            sizes = np.array([len(x) for x in ids])
            pieces = pack_shard(sizes, terms, window)
            doc, start, length, number, offset = np.array(pieces, np.int64).T
            sums = [zlib.crc32(ids[d][s:s + n].astype("<u4").tobytes()) for d, s, n, _, _ in pieces]
            owners = pa.concat_arrays(keys).take(pa.array(doc))
            batch = pa.RecordBatch.from_arrays(
                [owners, *map(pa.array, (start, length, np.array(sums, np.int64), sizes[doc], number + sequence, offset))], names=names)
            sequence += int(number[-1]) + 1
            ids, terms, keys = [], [], []
            return batch

        held = 0
        for batch in batches:
            names = [batch.schema.names[0], "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            for words in words_of(batch.column(1), SPACED, fold_case=True):
                encoded = tokenizer.encode(words)
                ids += encoded
                terms += np.split(words.hashes, words.offsets[1:-1])
                keys.append(batch.column(0).slice(words.first, len(encoded)))
                held += sum(map(len, encoded))
                if held >= SHARD_TOKENS:
                    yield flush()
                    held = 0
        if ids:
            yield flush()
        ids, terms, keys = [], [], []
        release_memory()

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """Cut the token ids of all documents into pieces and lay these into sequences.

    ``docs`` needs doc_id and text; other columns are ignored. A document is the
    ids of its whole text and ``END``; null and empty texts are ``END`` alone.
    ``tokenizer_file`` must be readable on every executor. Returns a row per
    piece: doc_id, start, length, ids_crc32 (of the ids as little-endian 32-bit
    numbers), doc_tokens, sequence_id and offset. Rows that share a doc_id are
    packed as documents of their own. Nothing is shuffled: neighbours come from
    the same task's input, and a lost task is packed again in the same way.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_packed(tokenizer_file, window), f"doc_id {kind}, {PIECES}")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens; the tokenizer lies in ``tokenizer_dir`` or $TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
