"""Hash filters of fixed size that tasks use to drop most rows before a join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of one filter: 2 MB, whatever the number of values. More values only let more rows through.
FILTER_BITS = 1 << 24
_PAGE = 32768  # bits in one of Spark's bitmaps


def hash_filters(rows: DataFrame, hashes: Column, group: Column) -> dict[int, np.ndarray]:
    """A bitmap of the hashes for each value of ``group``, which must have few values."""
    slot = hashes.bitwiseAND(FILTER_BITS - 1) + 1
    pages = (rows.groupBy(group.alias("part"), F.bitmap_bucket_number(slot).alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    found: dict[int, np.ndarray] = {}
    for row in pages:
        bits = found.setdefault(row["part"], np.zeros(FILTER_BITS // 8, np.uint8))
        at = (row["page"] - 1) * (_PAGE // 8)
        bits[at: at + _PAGE // 8] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return found


def hash_filter(rows: DataFrame, hashes: Column) -> np.ndarray:
    """One bitmap of all the hashes."""
    return hash_filters(rows, hashes, F.lit(0)).get(0, np.zeros(FILTER_BITS // 8, np.uint8))


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for each unsigned hash that may be in the filter, and surely for those that are."""
    slots = hashes & np.uint64(FILTER_BITS - 1)
    return (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 > 0


def passing(batch: pa.RecordBatch, column: int, bits: np.ndarray) -> pa.RecordBatch:
    """The rows of a batch whose long in ``column`` may be in the filter; null never is."""
    values = batch.column(column)
    known = values.is_valid().to_numpy(zero_copy_only=False)
    longs = values.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return batch.filter(pa.array(known & passes(bits, longs)))
