"""Near-duplicate documents through a multi-index Hamming join of MinHash signatures.

A signature holds ``CHUNKS * CHUNK`` symbols of 16 bits. Two signatures that
differ in fewer than ``CHUNKS * (ERRORS + 1)`` symbols have, by the pigeonhole
principle, a chunk with at most ``ERRORS`` = 1 differing symbol; indexing every
chunk with each one of its symbols left out therefore finds all such pairs with
plain equality joins. A pair at the similarity threshold is missed with a
probability of 0.00002. Found pairs are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.llm.components import connected_components
from trellis.llm.filters import hash_filter, passing
from trellis.llm.words import SPACED, Words, longs, mix, words_of
from trellis.session import fresh_dir
from trellis.sources.tables import read_table, write_table

CHUNKS, CHUNK = 6, 5
#: Bytes of shingle sets that are compared with each other at once.
BLOCK_BYTES = 1 << 21
_RANDOM = np.random.RandomState(7)
_FACTORS = _RANDOM.randint(1, 2**62, CHUNKS * CHUNK, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_SALTS = _RANDOM.randint(1, 2**62, CHUNKS * CHUNK, dtype=np.int64).astype(np.uint64)


def _shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingle hashes of the slice's documents in one array, and where each set starts.

    The upper 16 bits of the sort key hold the document's number in the slice.
    """
    counts = np.diff(words.offsets)
    grams, left, who = words.grams(size), words.left(), words.documents()
    at = np.flatnonzero(left[: len(grams)] >= size)
    hashes, owner = [grams[at]], [who[at]]
    for n in range(1, size):  # shorter texts are one shingle
        short = np.flatnonzero(counts == n)
        if len(short):
            hashes.append(words.grams(n)[words.offsets[short]])
            owner.append(short)
    keys = np.unique((np.concatenate(owner).astype(np.uint64) << np.uint64(48)) | (np.concatenate(hashes) >> np.uint64(16)))
    return keys & np.uint64((1 << 48) - 1), np.searchsorted(keys >> np.uint64(48), np.arange(len(counts) + 1, dtype=np.uint64))


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1), SPACED, fold_case=True):
                sets, borders = _shingle_sets(words, size)
                counts = np.diff(borders)
                some = np.flatnonzero(counts)
                at = borders[some]
                n, m = len(counts), CHUNKS * CHUNK
                whole, keys = np.zeros(n, np.uint64), np.zeros((len(some), m), np.uint64)
                if len(some):
                    mixed = mix(sets)
                    whole[some] = mix(np.add.reduceat(mixed, at) + counts[some].astype(np.uint64))
                    symbols = np.stack([mix(np.minimum.reduceat(mixed * f, at)) >> np.uint64(48) for f in _FACTORS], 1)
                    for c in range(CHUNKS):
                        for out in range(CHUNK):
                            packed = np.zeros(len(some), np.uint64)
                            for j in range(CHUNK):
                                if j != out:
                                    packed = (packed << np.uint64(16)) | symbols[:, c * CHUNK + j]
                            keys[:, c * CHUNK + out] = mix(packed ^ _SALTS[c * CHUNK + out])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(words.first, n), pa.array(counts), pa.array(longs(whole)),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum((counts > 0) * m)]), pa.int32()),
                                             pa.array(longs(keys.reshape(-1))))],
                    names=["doc_id", "n_shingles", "same", "keys"])

    return run


def _full_sets(size: int, wanted):
    """Sorted shingle sets of the wanted documents only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = passing(batch, 0, wanted.value)
            for words in words_of(batch.column(1), SPACED, fold_case=True):
                sets, borders = _shingle_sets(words, size)
                rows = [sets[a:b].tobytes() for a, b in zip(borders[:-1], borders[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first, len(rows)), pa.array(rows, pa.binary())],
                                                 names=["id", "shingles"])

    return run


def _similar(percent: int):
    """Pairs whose full sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (one, two) in enumerate(zip(batch.column(2), batch.column(3))):
                one, two = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(two.as_buffer(), np.uint64)
                if 100 * min(len(one), len(two)) >= percent * max(len(one), len(two)):
                    common = len(np.intersect1d(one, two, assume_unique=True))
                    keep[i] = 100 * common >= percent * (len(one) + len(two) - common)
            yield batch.select([0, 1]).filter(pa.array(keep))

    return run


def _block_links(percent: int):
    """One link for each two components that similar documents of a pair of blocks join."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, two in zip(batch.column(0), batch.column(1)):
                one, two = one.as_py(), two.as_py()
                sets = [np.frombuffer(d["shingles"], np.uint64) for d in two]
                joined, sizes = np.concatenate(sets), np.array([len(x) for x in sets])
                groups, order = np.array([d["component"] for d in two]), np.argsort(joined, kind="stable")
                owner = np.repeat(np.arange(len(sets)), sizes)[order]  # an inverted index of the block
                known, bounds = np.unique(joined[order], return_index=True)
                bounds = np.append(bounds, len(joined))
                links = {}
                for doc in one:
                    others = groups != doc["component"]
                    if not others.any():
                        continue
                    own = np.frombuffer(doc["shingles"], np.uint64)
                    at = np.searchsorted(known, own).clip(max=len(known) - 1)
                    at = at[known[at] == own]
                    counts = bounds[at + 1] - bounds[at]
                    places = np.repeat(bounds[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                    common = np.bincount(owner[places], minlength=len(sets))
                    for i in np.flatnonzero(others & (100 * common >= percent * (sizes + len(own) - common))):
                        links[doc["component"], int(groups[i])] = None
                if links:
                    a, b = zip(*links)
                    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar sets of word shingles.

    ``docs`` needs a long doc_id and text; other columns are ignored. Words end
    at white space, A-Z count as a-z, and a text of fewer than ``shingle`` words
    is one shingle. Two documents are linked if their sets share at least
    ``percent`` % of their union. Returns a row for each row of ``docs``: doc_id,
    n_shingles and component_id, the smallest doc_id that links lead to. Texts
    without words are linked with nothing, and neither are rows with a null
    doc_id, whose component is null. Rows that share a doc_id count as one
    document.

    Equal sets are merged first, so thousands of copies cost one signature. In
    each index bucket all members are compared with its smallest document; only
    those that are still in another component than that one are then compared
    with the rest of the bucket, which finds every remaining link without
    pairing up members that are already connected.
    """
    spark = docs.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, fresh_dir(spark, name))

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = kept(texts.mapInArrow(_signatures(shingle), "doc_id bigint, n_shingles bigint, same bigint, keys array<bigint>"),
                  "signatures")
    linkable = signed.filter("n_shingles > 0 and doc_id is not null")
    first = linkable.groupBy("same").agg(F.min("doc_id").alias("id"))
    index = kept(linkable.join(first.withColumnRenamed("id", "doc_id"), ["same", "doc_id"], "left_semi")
                 .select(F.col("doc_id").alias("id"), F.explode("keys").alias("key")), "signature-index")
    sizes = index.groupBy("key").count().filter("count > 1")
    members = kept(index.join(sizes, "key"), "bucket-members")
    shared = members.groupBy("id").agg(F.sum("count").alias("shared"))
    heads = members.join(shared, "id").groupBy("key").agg(F.max(F.struct("shared", (-F.col("id")).alias("first"))).alias("top"))
    members = kept(members.join(heads.select("key", (-F.col("top.first")).alias("head")), "key").select("key", "id", "head"), "bucket-heads")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that are similar on their full sets."""
        pairs = kept(pairs.distinct(), "candidate-pairs")
        ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
        wanted = spark.sparkContext.broadcast(hash_filter(ids, F.col("id")))
        sets = kept(texts.mapInArrow(_full_sets(shingle, wanted), "id bigint, shingles binary"), "shingle-sets")
        return kept(pairs.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "two"), "b").select("a", "b", "one", "two")
                    .mapInArrow(_similar(percent), "a bigint, b bigint"), "similar-pairs")

    tested = members.filter("id <> head").select(F.least("head", "id").alias("a"), F.greatest("head", "id").alias("b"))
    links = confirmed(tested)
    groups = connected_components(links)
    families = connected_components(tested).toDF("id", "family").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = families.groupBy("family").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    open_ids = kept(families.join(split, "family", "left_semi"), "open-families")
    wanted = spark.sparkContext.broadcast(hash_filter(open_ids, F.col("id")))
    sets = kept(texts.mapInArrow(_full_sets(shingle, wanted), "id bigint, shingles binary").join(open_ids, "id"), "open-sets")
    blocks = sets.groupBy("family").agg(F.ceil(F.sum(F.length("shingles")) / BLOCK_BYTES).alias("blocks"))
    packed = kept(sets.join(blocks, "family").groupBy("family", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
                  .agg(F.collect_list(F.struct("component", "shingles")).alias("docs")), "set-blocks")
    pairs = (packed.toDF("family", "i", "one").join(packed.toDF("family", "j", "two"), "family").filter("i <= j").select("one", "two"))
    late = kept(pairs.repartition(F.xxhash64("one", "two")).mapInArrow(_block_links(percent), "a bigint, b bigint"), "late-links")
    groups = connected_components(links.unionByName(late))
    return (signed.withColumn("same", F.when(F.col("n_shingles") > 0, F.col("same"))).join(first, "same", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("id", "doc_id")).alias("id"))
            .join(groups, "id", "left").select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group at 3-word shingles and a similarity of 0.85; the smallest id of a group is kept."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
