"""Word and n-gram hashes of whole texts, computed column-wise with numpy.

Texts are joined, separated by a line break, into slices of a few megabytes, so
that one vector operation covers thousands of documents while memory stays
bounded. Every hash is a polynomial over the content alone: the same words give
the same hash in any document, slice, task or run.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_TEXTS = 1 << 16

_BYTES = np.arange(256)
#: Bytes of words that white space ends: everything but space, tab, \n, \v, \f and \r.
SPACED = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Bytes of lower-cased alphanumeric words: digits, ASCII letters and all non-ASCII characters.
ALNUM = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

_CODES = np.random.RandomState(20240229).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = n + n // 4
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_BYTE_POWERS = _Powers(0x9E3779B97F4A7C15)
_WORD_POWERS = _Powers(0xC2B2AE3D27D4EB4F)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA3B195354A39B70D)
    return h ^ (h >> np.uint64(32))


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, inverse: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end) from prefix sums of value times power."""
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def prefix_sums(values: np.ndarray, powers: _Powers) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums (one longer than ``values``) and the inverse powers for ``span_hashes``."""
    up, down = powers.to(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return sums, down


def byte_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums over bytes, for hashes of any byte span."""
    return prefix_sums(_CODES[data], _BYTE_POWERS)


@dataclass
class Words:
    """Words of consecutive documents ``first`` .. ``first + len(offsets) - 2`` of a batch."""

    first: int
    data: np.ndarray  #: bytes of the slice
    starts: np.ndarray  #: byte where each word starts
    ends: np.ndarray  #: byte after each word
    hashes: np.ndarray
    offsets: np.ndarray  #: index of each document's first word, and the number of words at the end

    def left(self) -> np.ndarray:
        """For each word, how many words its document has from there on."""
        counts = np.diff(self.offsets)
        return np.repeat(self.offsets[1:], counts) - np.arange(len(self.hashes))

    def documents(self) -> np.ndarray:
        """For each word, its document's number within the slice."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        return prefix_sums(self.hashes, _WORD_POWERS)

    def grams(self, k: int) -> np.ndarray:
        """Hash of the k words from each start; only starts with ``left() >= k`` stay in one document."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        sums, inverse = self.sums()
        starts = np.arange(n)
        return span_hashes(sums, starts, starts + k, inverse)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of at most ``SLICE_TEXTS`` consecutive texts as UTF-8, about ``limit`` bytes each.

    A longer text is a run of its own.
    """
    first, run, size = 0, [], 0
    for i, text in enumerate(texts.cast(pa.large_binary())):
        text = text.as_py() or b""
        if run and (size + len(text) > limit or len(run) == SLICE_TEXTS):
            yield first, run
            first, run, size = i, [], 0
        run.append(text)
        size += len(text) + 1
    if run:
        yield first, run


def words_of(texts: pa.Array, kind: np.ndarray = SPACED, fold_case: bool = False) -> Iterator[Words]:
    """Split whole texts into hashed words; ``fold_case`` treats A-Z as a-z. Null has no words."""
    for first, run in text_slices(texts):
        data = np.frombuffer(b"\n" + b"\n".join(run) + b"\n", np.uint8)
        inside = kind[data]
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        sums, inverse = prefix_sums((_FOLDED if fold_case else _CODES)[data], _BYTE_POWERS)
        borders = np.cumsum([1] + [len(t) + 1 for t in run])
        yield Words(first, data, starts, ends, span_hashes(sums, starts, ends, inverse), np.searchsorted(starts, borders))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[: len(out) - step], out[step:])
        have += step
    return out


def longs(values: np.ndarray) -> np.ndarray:
    """Unsigned hashes as Spark's signed longs."""
    return values.view(np.int64)


def release_memory() -> None:
    """Give freed memory back to the system, for the other workers of the machine.

    Python workers live on after a task, and both Arrow and the C library keep what it freed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)
