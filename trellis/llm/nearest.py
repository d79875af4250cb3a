"""Nearest vectors by multi-probe hashing with p-stable projections.

Each table puts a vector into the bucket that the cells of some random projections
name. A neighbour may lie in a nearby bucket: how likely it is in each follows from
the query's place within its cells and from the usual distance of neighbours. A
query visits buckets in that order, in all tables, until their chances add up to a
sum under which enough neighbours of a sample were found. What lies there is
ranked by its exact distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.llm.words import longs, mix
from trellis.operators.skew import hot_key_salts
from trellis.session import fresh_dir
from trellis.sources.tables import read_table, write_table

TABLES = 2
#: Vectors of a bucket to aim for, and width of a cell in standard deviations of a projection.
BUCKET_ROWS, CELL_WIDTH = 32, 2.5
#: log2 of the cells that such a projection spreads the vectors over.
_CELL_BITS = 1.2
#: Vectors compared in one task, and most buckets of a table that a query ranks.
ZONE_ROWS, RANKED = 1024, 2048
#: Sampled vectors for the spread of projections, how many of them look for their true neighbours, and the share to be found.
SAMPLE, TRIALS, RECALL = 2048, 100, 0.95
_STEPS = np.arange(-2, 3)
_erf = np.vectorize(math.erf, otypes=[float])

FOUND = "array<struct<score: double, vec_id: bigint>>"


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of equal length as rows in double precision."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


@dataclass
class Tables:
    """Projections of all tables and how far a search goes; its size depends on the dimension alone."""

    directions: np.ndarray  #: table, dimension, function
    widths: np.ndarray  #: table, function
    shifts: np.ndarray
    codes: np.ndarray  #: an odd number for each table and function
    spread: float = 1.0  #: standard deviation of a neighbour's projection around the query's
    chance: float = math.inf  #: sum of chances at which a search ends

    def _cells(self, table: int, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ self.directions[table] + self.shifts[table]) / self.widths[table]

    def keys(self, table: int, vectors: np.ndarray) -> np.ndarray:
        """Each vector's bucket."""
        cells = np.floor(self._cells(table, vectors)).astype(np.int64).astype(np.uint64)
        return longs(mix((cells * self.codes[table]).sum(axis=1, dtype=np.uint64)))

    def ranked(self, table: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Buckets from the likeliest on, and for each the chances of those before it."""
        cells = self._cells(table, query[None])[0]
        chances, keys = np.ones(1), np.zeros(1, np.uint64)
        for place, width, code in zip(cells, self.widths[table], self.codes[table]):
            borders = (np.floor(place) + np.append(_STEPS, _STEPS[-1] + 1) - place) * width / (self.spread * math.sqrt(2))
            chances = np.outer(chances, np.diff(_erf(borders)) / 2).ravel()
            keys = (keys[:, None] + (np.floor(place) + _STEPS).astype(np.int64).astype(np.uint64) * code).ravel()
            if len(keys) > RANKED:
                best = np.argpartition(-chances, RANKED)[:RANKED]
                chances, keys = chances[best], keys[best]
        order = np.argsort(-chances, kind="stable")
        return longs(mix(keys[order])), np.cumsum(chances[order]) - chances[order]

    def visited(self, table: int, query: np.ndarray) -> np.ndarray:
        keys, before = self.ranked(table, query)
        return keys[(before <= self.chance) | (np.arange(len(keys)) == 0)]


def _closest(ids: np.ndarray, vectors: np.ndarray, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of the k nearest vectors with another id; ties go by id, repeated rows count once."""
    scores = np.sqrt(np.square(vectors - query).sum(axis=1))
    order = np.lexsort((ids, scores))
    order = order[ids[order] != own]
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(ids[order]) != 0) | (np.diff(scores[order]) != 0)
    order = order[new][:k]
    return order, scores[order]


def _true_neighbours(vectors: DataFrame, trials: list, k: int) -> list:
    """Rows (trial, vec_id, score, embedding) with the k nearest of all vectors for each trial, read in blocks."""
    asked = [(row["vec_id"], np.array(row["embedding"], float)) for row in trials]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, matrix = batch.column(0).to_numpy(), _matrix(batch.column(1))
            for trial, (own, query) in enumerate(asked):
                at, scores = _closest(ids, matrix, own, query, k)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), trial)), pa.array(scores), *(c.take(pa.array(at)) for c in batch.columns)],
                                                 names=["trial", "score", "vec_id", "embedding"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    found = vectors.mapInArrow(best, f"trial bigint, score double, vec_id bigint, embedding {kind}")
    nearest = F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id", "embedding"))), 1, k)
    return found.groupBy("trial").agg(nearest.alias("near")).selectExpr("trial", "inline(near)").collect()


def fit_tables(vectors: DataFrame, k: int) -> Tables:
    """Learn cell widths from ``SAMPLE`` vectors, and how far to search from the true neighbours of ``TRIALS`` of them."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    rows = np.array([r["embedding"] for r in sample], float)
    functions = min(rows.shape[1], max(0, int(math.log2(vectors.count() / BUCKET_ROWS) / _CELL_BITS)))
    rng = np.random.RandomState(7)
    directions = np.stack([np.linalg.qr(rng.normal(size=(rows.shape[1], functions)))[0] for _ in range(TABLES)])
    widths = np.stack([CELL_WIDTH * np.maximum((rows @ d).std(axis=0), 1e-12) for d in directions])
    tables = Tables(directions, widths, rng.uniform(size=widths.shape) * widths,
                    rng.randint(1, 2**62, size=widths.shape).astype(np.uint64) * np.uint64(2) + np.uint64(1))
    near = _true_neighbours(vectors, sample[:TRIALS], k)
    if near:
        tables.spread = max(float(np.median([r["score"] for r in near])), 1e-12) / math.sqrt(rows.shape[1])
        needed = np.full(len(near), np.inf)
        matrix = np.array([r["embedding"] for r in near], float)
        for table in range(TABLES):
            ranks = [dict(zip(*map(np.ndarray.tolist, tables.ranked(table, np.array(r["embedding"], float))))) for r in sample[:TRIALS]]
            needed = np.minimum(needed, [ranks[r["trial"]].get(key, np.inf) for r, key in zip(near, tables.keys(table, matrix).tolist())])
        tables.chance = float(np.sort(needed)[math.ceil(RECALL * len(needed)) - 1])
    return tables


def _compare(k: int):
    """Rank the vectors of a zone for each query that visits it; vectors come first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zone, held, ready = None, [], None
        for batch in batches:
            zones, pieces, asked = (batch[c].to_numpy(zero_copy_only=False) for c in ("zone", "piece", "asked"))
            borders = np.flatnonzero((np.diff(zones) != 0) | (np.diff(pieces) != 0) | (np.diff(asked) != 0)) + 1
            for start, end in zip([0, *borders], [*borders, len(zones)]):
                part = batch.slice(start, end - start)
                if (zones[start], pieces[start]) != zone:
                    zone, held, ready = (zones[start], pieces[start]), [], None
                if not asked[start]:
                    held.append(part)
                    continue
                if not held:
                    continue
                if ready is None:
                    table = pa.Table.from_batches(held).combine_chunks()
                    buckets, own = np.unique(table["keys"].combine_chunks().flatten().to_numpy(), return_inverse=True)
                    ready = table["vec_id"].to_numpy(), _matrix(table["embedding"].combine_chunks()), buckets, own
                ids, vectors, buckets, own = ready
                found = []
                for query, vector, keys in zip(part["vec_id"].to_pylist(), _matrix(part["embedding"]), part["keys"]):
                    at = np.flatnonzero(np.isin(buckets, keys.values.to_numpy())[own]) if keys.is_valid else np.arange(len(ids))
                    best, scores = _closest(ids[at], vectors[at], query, vector, k)
                    found.append([{"score": s, "vec_id": i} for s, i in zip(scores.tolist(), ids[at][best].tolist())])
                yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(found, pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())])))],
                                                 names=["query_id", "found"])

    return run


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of rows with an id and a finite vector other than zero, of the length that most have."""
    known = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").filter(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
        & F.exists("embedding", lambda x: x != 0))
    usual = known.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return known.filter(F.size("embedding") == (usual["size"] if usual else 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return (query_id, rank, vec_id, score): the k nearest vectors found for each query, by Euclidean distance.

    Both tables need vec_id and embedding; other columns are ignored. Vectors that are null,
    zero, of unusual length or hold null or non-finite numbers take no part, nor do rows without id.
    A query never finds its own id. Distances are exact, ties go to the smaller vec_id, and repeated
    rows count once. About ``RECALL`` of the true neighbours are found. A query that finds fewer than
    k is compared with all vectors. Empty tables give no rows.
    """
    spark = vectors.sparkSession
    known = write_table(usable_vectors(vectors), fresh_dir(spark, "vectors"))
    n = known.count()
    if not n:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    tables, zones = fit_tables(known, k), -(-n // ZONE_ROWS)
    asking = usable_vectors(queries)
    kind = known.schema["embedding"].dataType.simpleString()
    fields = f"zone bigint, keys array<bigint>, vec_id bigint, embedding {kind}"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column(1))
            for table in range(TABLES):
                keys = tables.keys(table, matrix)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32)), pa.array(keys))
                yield pa.RecordBatch.from_arrays([pa.array(keys % zones + table * zones), lists, *batch.columns], names=["zone", "keys", "vec_id", "embedding"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, numbers, lists = [], [], []
            for row, query in enumerate(_matrix(batch.column(1))):
                for table in range(TABLES):
                    keys = tables.visited(table, query)
                    for zone in np.unique(keys % zones):
                        owner.append(row)
                        numbers.append(zone + table * zones)
                        lists.append(keys[keys % zones == zone])
            if owner:
                yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(lists, pa.list_(pa.int64())), *(
                    c.take(pa.array(owner)) for c in batch.columns)], names=["zone", "keys", "vec_id", "embedding"])

    placed = known.mapInArrow(place, fields)
    pieces = hot_key_salts(placed.groupBy("zone").agg(F.count("*").alias("n")), ["zone"], "n", 2 * ZONE_ROWS)
    count = F.coalesce("_salts", F.lit(1))
    stored = placed.join(pieces, "zone", "left").withColumn("piece", F.pmod(F.xxhash64("vec_id"), count).cast("int"))

    def search(visits: DataFrame) -> DataFrame:
        copied = visits.join(pieces, "zone", "left").withColumn("piece", F.explode(F.sequence(F.lit(0), count - 1)))
        columns = ("zone", "piece", "asked", "keys", "vec_id", "embedding")
        rows = stored.withColumn("asked", F.lit(0)).select(*columns).unionByName(copied.withColumn("asked", F.lit(1)).select(*columns))
        found = rows.repartition("zone", "piece").sortWithinPartitions("zone", "piece", "asked").mapInArrow(_compare(k), f"query_id bigint, found {FOUND}")
        # a vector is found once in each table at most
        best = F.slice(F.array_distinct(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k * TABLES)), 1, k)
        return found.groupBy("query_id").agg(best.alias("found"))

    result = write_table(search(asking.mapInArrow(visit, fields)), fresh_dir(spark, "neighbours"))
    enough = result.filter(F.size("found") >= k)
    short = write_table(asking.join(enough, F.col("vec_id") == F.col("query_id"), "left_anti"), fresh_dir(spark, "short-queries"))
    if not short.isEmpty():
        everywhere = short.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(zones - 1).cast("bigint"))).alias("zone"),
                                  F.lit(None).cast("array<bigint>").alias("keys"), "vec_id", "embedding")
        enough = enough.unionByName(search(everywhere))
    return enough.select("query_id", F.posexplode("found").alias("place", "near")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", "near.score")


def neighbours_of_every_hundredth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of each one whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0"))
