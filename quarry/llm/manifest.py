"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs.

Rows become leaves of one tree per value of a column, and the trees' roots leaves of a last
one. Leaves are cut into aligned blocks, each hashed by itself up to one digest. From there
on blocks exchange digests in rounds, as in a butterfly network: a block meets one block out
of every neighbouring subtree, so all of them compute their common ancestor, some of them
redundantly, and each keeps the siblings it saw. After the last round every block knows the
root and its whole proof; nothing has to be sent back down.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from quarry.llm.tables import in_order, stored

FANOUT = 8
#: Levels that a block hashes by itself: it holds up to FANOUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 4
#: A proof's level: digests (hex) left and right of the node, one after the other.
SIBLINGS = StructType([StructField("before", StringType()), StructField("after", StringType())])
PROOF = ArrayType(SIBLINGS)


def record_digest(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of a row's values, each as its length in bytes, a colon and its text; null is ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; another one than the manifest's means that the row was changed."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def _height(count: Column) -> Column:
    """Levels above ``count`` leaves: none above a single one."""
    return F.size(F.filter(F.array(*[F.lit(FANOUT**k) for k in range(21)]), lambda size: size < count))


def _levels(leaves: list[str], height: int) -> list[list[str]]:
    levels = [leaves]
    for _ in range(height):
        below = levels[-1]
        levels.append([sha256("".join(below[at : at + FANOUT]).encode()).hexdigest() for at in range(0, len(below), FANOUT)])
    return levels


@F.arrow_udf(StringType())
def _top(blocks: pa.Array, heights: pa.Array) -> pa.Array:
    return pa.array([_levels(leaves, height)[-1][0] for leaves, height in zip(blocks.to_pylist(), heights.to_pylist(), strict=True)], pa.string())


@F.arrow_udf(ArrayType(PROOF))
def _proofs(blocks: pa.Array, heights: pa.Array) -> pa.Array:
    """For each leaf of a block its siblings up to the block's top."""
    found = []
    for leaves, height in zip(blocks.to_pylist(), heights.to_pylist(), strict=True):
        proofs: list[list[dict[str, str]]] = [[] for _ in leaves]
        for k, level in enumerate(_levels(leaves, height)[:-1]):
            sides = []
            for at in range(len(level)):
                first = at - at % FANOUT
                sides.append({"before": "".join(level[first:at]), "after": "".join(level[at + 1 : first + FANOUT])})
            for leaf, proof in enumerate(proofs):
                proof.append(sides[leaf // FANOUT**k])
        found.append(proofs)
    return pa.array(found, to_arrow_type(ArrayType(PROOF)))


def _numbered(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    """``rows`` with their ``place`` (from 0) in their ``tree``, in the order of ``columns``, and the tree's ``count``."""
    placed = in_order(rows, ["tree", *columns], name)
    spans = placed.groupBy("tree", "_part").agg(F.min("_at").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    spans = spans.select("tree", "_part", (F.sum("size").over(tree.orderBy("_part")) - F.col("size") - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("count"))
    return placed.join(spans, ["tree", "_part"]).withColumn("place", F.col("_at") + F.col("shift")).drop("_at", "_part", "shift")


def _exchange(nodes: DataFrame, width: int) -> DataFrame:
    """One round: blocks whose digests cover ``width`` blocks each learn the digest above.

    Of each subtree, the block at one offset meets those at the same offset in the up to
    ``FANOUT - 1`` neighbours. The last subtree may lack offsets; its blocks stand in there too.
    """
    node, last = F.expr(f"block div {width}"), F.expr(f"(blocks - 1) div {width}")
    open_tree = F.col("blocks") > width
    offset = F.when(open_tree, F.col("block") % width).otherwise(F.col("block"))
    stands_in = open_tree & (node == last) & (last % FANOUT != 0)
    offsets = F.when(stands_in, F.sequence(offset, F.lit(width - 1).cast("long"), F.col("blocks") - last * width)).otherwise(F.array(offset))
    sent = nodes.select("tree", "blocks", F.floor(node / FANOUT).alias("group"), F.explode(offsets).alias("offset"), offset.alias("own"), F.struct(node.alias("node"), "digest", "block", "proof").alias("sent"))
    met = sent.groupBy("tree", "blocks", "group", "offset").agg(F.array_sort(F.collect_list(F.struct("sent", (F.col("own") == F.col("offset")).alias("stays")))).alias("met"))
    each = met.select("tree", "blocks", F.transform("met", lambda m: m["sent"]).alias("all"), F.explode("met").alias("me")).where("me.stays")

    def digests(rows: Column) -> Column:
        return F.array_join(F.transform(rows, lambda row: row["digest"]), "")

    mine = F.col("me.sent.node")
    siblings = F.struct(digests(F.filter("all", lambda row: row["node"] < mine)).alias("before"), digests(F.filter("all", lambda row: row["node"] > mine)).alias("after"))
    return each.select(
        "tree",
        "blocks",
        F.col("me.sent.block").alias("block"),
        F.when(open_tree, F.sha2(digests(F.col("all")), 256)).otherwise(F.col("me.sent.digest")).alias("digest"),
        F.when(open_tree, F.concat("me.sent.proof", F.array(siblings))).otherwise(F.col("me.sent.proof")).alias("proof"),
    )


def _united(nodes: DataFrame) -> DataFrame:
    """``tree, block, blocks, digest`` with every digest replaced by its tree's root, and the ``proof`` up to it."""
    most = nodes.agg(F.max("blocks")).first()[0] or 0
    nodes, width = nodes.withColumn("proof", F.array().cast(PROOF)), 1
    while width < most:
        nodes = _exchange(nodes, width)
        width *= FANOUT
    return stored(nodes, "roots")


def merkle_manifest(rows: DataFrame, leaf: str = "leaf", key: str = "doc_id", part: str = "lang", keep: tuple[str, ...] = ()) -> DataFrame:
    """``key, *keep, leaf, subroot, root, proof`` for every row.

    ``leaf`` holds the rows' digests (see ``record_digest``). Rows with one value of ``part``
    form a tree, by ascending key (null first; equal keys by leaf): as long as there are
    several nodes, every eight neighbours, and what is left over, become the digest of their
    digests. The trees' last nodes (``subroot``), by ``part`` as text (null first), form one
    more tree with the ``root``. A row alone in its tree is its subroot. ``proof`` lists the
    siblings level by level, from the leaf to the root (see ``folded_root``).
    """
    carried = F.struct(F.col(key).alias("key"), F.col(leaf).alias("leaf"), *[F.col(name).alias(f"keep{n}") for n, name in enumerate(keep)])
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    numbered = _numbered(rows.select(tree.alias("tree"), carried.alias("row")), ["row"], "leaves")
    per_block = FANOUT**BLOCK_LEVELS
    block = F.floor(F.col("place") / per_block).alias("block")
    blocks = stored(numbered.groupBy("tree", "count", block).agg(F.array_sort(F.collect_list("row")).alias("rows")), "blocks")
    height = F.least(_height(F.col("count")), F.lit(BLOCK_LEVELS))
    tops = blocks.select("tree", "block", F.ceil(F.col("count") / per_block).alias("blocks"), _top("rows.leaf", height).alias("digest"))
    subtrees = _united(tops)

    subroots = subtrees.where("block = 0").select(F.lit("").alias("tree"), F.struct(F.col("tree").alias("name"), "digest").alias("row"))
    trees = stored(_numbered(subroots, ["row"], "subroots"), "trees")
    whole = _united(trees.select("tree", F.col("place").alias("block"), F.col("count").alias("blocks"), "row.digest"))
    roots = whole.join(trees.select(F.col("place").alias("block"), "row.name"), "block").select(F.col("name").alias("tree"), F.col("digest").alias("root"), F.col("proof").alias("last"))
    above = subtrees.join(roots, "tree").select("tree", "block", F.col("digest").alias("subroot"), "root", F.concat("proof", "last").alias("above"))

    leaves = F.inline(F.arrays_zip("rows", _proofs("rows.leaf", height))).alias("row", "proof")
    found = blocks.join(above, ["tree", "block"]).select("subroot", "root", "above", leaves)
    return found.select(
        F.col("row.key").alias(key), *[F.col(f"row.keep{n}").alias(name) for n, name in enumerate(keep)], "row.leaf", "subroot", "root", F.concat("proof", "above").alias("proof")
    )
