"""Hash trees over a dataset, with a proof for every row.

Rows are leaves of one tree per group, and the groups' roots are the leaves of
the tree above. Leaves are cut into aligned blocks, one a partition. The blocks
of a tree then swap roots as in a butterfly network: in each round, the blocks
whose numbers differ in one digit to the base of the fanout meet, and all of them
hash their common ancestor. So every block ends up with its own path to the root,
and nothing has to be sent down the tree again.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trellis.operators.numbering import number_rows
from trellis.session import fresh_dir
from trellis.sources.tables import write_table

#: Children of a node, and levels of the tree within one block.
FANOUT = 2
BLOCK_LEVELS = 12

PROOF = "array<struct<before: string, after: string>>"


def record_digest(*columns: Column) -> Column:
    """SHA-256, in hexadecimal, of the columns' text forms, each with its length in bytes; null is ``-``."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, siblings: F.sha2(F.concat(siblings["before"], node, siblings["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda siblings: F.concat(siblings["before"], siblings["after"])), ""), 256)


def _levels(nodes: list[str], fanout: int, levels: int | None) -> list[list[str]]:
    """All levels above ``nodes``, itself first; up to a single node if ``levels`` is not given."""
    out = [nodes]
    while len(out[-1]) > 1 if levels is None else len(out) <= levels:
        below = out[-1]
        out.append([sha256("".join(below[i: i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return out


def _block_levels(table: pa.Table, fanout: int, levels: int) -> list[list[str]]:
    """The levels of one block, whose leaves come in order; the only block of a tree ends in its root."""
    alone = table["leaves"][0].as_py() <= fanout**levels
    return _levels(table["leaf"].to_pylist(), fanout, None if alone else levels)


def _with_siblings(leaves: pa.Table, block: pa.Table, fanout: int, levels: int) -> pa.Table:
    """Rows of a block with their proofs: siblings within the block, then those of the block."""
    leaves = leaves.sort_by("place")
    before, after, picks, first = [], [], [], 0
    own = np.arange(leaves.num_rows)
    for nodes in _block_levels(leaves, fanout, levels)[:-1]:
        for i in range(len(nodes)):
            start = i - i % fanout
            before.append("".join(nodes[start:i]))
            after.append("".join(nodes[i + 1: start + fanout]))
        picks.append(first + own)
        first, own = first + len(nodes), own // fanout
    for siblings in block["proof"][0].as_py():
        before.append(siblings["before"])
        after.append(siblings["after"])
        picks.append(np.full(leaves.num_rows, len(before) - 1))
    at = pa.array(np.stack(picks, axis=1).ravel() if picks else np.zeros(0, np.int64))
    pairs = pa.StructArray.from_arrays([pa.array(x, pa.string()).take(at) for x in (before, after)], names=["before", "after"])
    offsets = pa.array(np.arange(leaves.num_rows + 1, dtype=np.int32) * len(picks))
    return pa.table([leaves["row"], *[pa.chunked_array([pa.array([block[c][0].as_py()] * leaves.num_rows, pa.string())]) for c in ("subroot", "root")],
                     pa.chunked_array([pa.ListArray.from_arrays(offsets, pairs)])], names=["row", "subroot", "root", "proof"])


def _exchanged(blocks: DataFrame, rounds: int, fanout: int) -> DataFrame:
    """Blocks (tree, blocks, block, node) with their tree's root as node and their proof.

    Each tree is filled up with empty blocks to a power of the fanout, so that
    every block has its partners in every round.
    """
    full = F.element_at(F.filter(F.array(*[F.lit(fanout**i) for i in range(rounds + 1)]), lambda size: size >= F.col("blocks")), 1)
    last = F.col("block") == F.col("blocks") - 1
    added = F.explode(F.when(last, F.sequence("block", full - 1)).otherwise(F.array("block")))
    state = blocks.withColumn("full", full).select("tree", "blocks", "full", F.col("block").alias("real"), "node", added.alias("block")).select(
        "tree", "blocks", "full", "block", F.when(F.col("real") == F.col("block"), F.col("node")).alias("node"), F.array().cast(PROOF).alias("proof"))
    for step in (fanout**i for i in range(rounds)):
        active = F.col("full") > step
        digit = F.floor(F.col("block") / step) % fanout
        partners = Window.partitionBy("tree", "meeting").orderBy("block")
        state = (state.withColumn("meeting", F.when(active, F.col("block") - digit * step).otherwise(F.col("block")))
                 .withColumn("before", F.array_join(F.collect_list("node").over(partners.rowsBetween(Window.unboundedPreceding, -1)), ""))
                 .withColumn("after", F.array_join(F.collect_list("node").over(partners.rowsBetween(1, Window.unboundedFollowing)), "")))
        family = F.concat("before", F.coalesce("node", F.lit("")), "after")
        state = state.select(
            "tree", "blocks", "full", "block", F.when(active, F.when(family != "", F.sha2(family, 256))).otherwise(F.col("node")).alias("node"),
            F.when(active, F.concat("proof", F.array(F.struct("before", "after")))).otherwise(F.col("proof")).alias("proof"))
    return state.filter("block < blocks").select("tree", "block", "node", "proof")


def inclusion_proofs(rows: DataFrame, digest: str, order: str, group: str | None = None,
                     fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to every row.

    The digests in column ``digest`` (hexadecimal, not null) are the leaves. Those of one
    ``group`` form a tree in ``order``, nulls first, and rows that tie there go by
    digest. Every ``fanout`` consecutive nodes, fewer at the end of a level, become one,
    until a single one remains: the subroot. The subroots, ordered by group, form the
    tree that ends in ``root``. ``proof`` holds the siblings before and after the
    row's node on each level, from the leaf up. A tree of one leaf is that leaf.
    Repeated rows are leaves of their own; an empty table gives no rows. Columns that
    bear one of the three new names are replaced.
    """
    spark, width = rows.sparkSession, fanout**block_levels
    kept = rows.drop("subroot", "root", "proof")
    packed = kept.select(F.struct(*kept.columns).alias("row"), (F.col(group) if group else F.lit(0)).alias("name"),
                         F.col(order).alias("key"), F.col(digest).alias("leaf"))
    numbered = number_rows(packed, F.asc_nulls_first("name"), F.asc_nulls_first("key"), F.asc("leaf"))
    trees = write_table(numbered.groupBy("name").agg(F.min("number").alias("tree"), F.count("*").alias("leaves")), fresh_dir(spark, "trees"))
    named = trees.withColumnRenamed("name", "own")
    place = F.col("number") - F.col("tree")
    placed = (numbered.join(named, F.col("name").eqNullSafe(F.col("own")))
              .select("row", "leaf", "tree", "leaves", place.alias("place"), F.floor(place / width).alias("block")))

    def top(key: tuple, leaves: pa.Table) -> pa.Table:
        node = _block_levels(leaves.sort_by("place"), fanout, block_levels)[-1][0]
        return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "blocks": [-(-leaves["leaves"][0].as_py() // width)], "node": [node]})

    blocks = write_table(placed.drop("row").groupBy("tree", "block").applyInArrow(
        top, "tree bigint, block bigint, blocks bigint, node string"), fresh_dir(spark, "blocks"))
    most, rounds = blocks.agg(F.max("blocks")).first()[0] or 1, 0
    while fanout**rounds < most:
        rounds += 1
    paths = _exchanged(blocks, rounds, fanout).withColumnRenamed("node", "subroot")
    if group:
        paths = write_table(paths, fresh_dir(spark, "block-proofs"))
        subroots = paths.filter("block = 0").join(trees, "tree").select("tree", "name", F.col("subroot").alias("node"))
        upper = inclusion_proofs(subroots, "node", "name", None, fanout, block_levels).select("tree", "root", F.col("proof").alias("above"))
        paths = paths.join(upper, "tree").withColumn("proof", F.concat("proof", "above")).drop("above")
    else:
        paths = paths.withColumn("root", F.col("subroot"))

    def prove(leaves: pa.Table, block: pa.Table) -> pa.Table:
        return _with_siblings(leaves, block, fanout, block_levels)

    kind = placed.schema["row"].dataType.simpleString()
    return (placed.groupBy("tree", "block").cogroup(paths.groupBy("tree", "block"))
            .applyInArrow(prove, f"row {kind}, subroot string, root string, proof {PROOF}").select("row.*", "subroot", "root", "proof"))
