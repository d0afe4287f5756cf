"""Merkle manifest of a corpus: one digest for all documents, and per document the proof that it belongs.

Documents are the leaves of one tree per source, ordered by id.  Every three neighbours (a last run may
be shorter) become the digest of their digests, until one is left: the source's subroot.  The subroots
form the last tree, whose top is the root.

All levels of ``3**_LEVELS`` neighbouring leaves are built in one window partition.  A node stands in the
row of its first leaf, so its siblings are a fixed number of rows away: ``lead`` and ``lag`` columns,
masked by the node's slot in its run, supply them, and the first child's row hashes the parent.  The
tops of these blocks are the next table's leaves, hundreds of times fewer, so neither a large source
nor a large corpus meets in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.ordering import PART, PLACE, stored_in_order
from sluice.session import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
_LEVELS = 6
_BLOCK = ARITY**_LEVELS
_STEPS = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts, one after another; null parts are left out."""
    return F.sha2(F.concat(*[F.coalesce(p, F.lit("")) for p in parts]), 256)


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Digest of a record: each value as its length in UTF-8 bytes, ``:`` and itself, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts])


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows with their place ``_at`` (from 0) in their ``_tree``, by ``order``, and the tree's size ``_of``."""
    placed = stored_in_order(rows, ["_tree", *order])
    runs = placed.groupBy(PART, "_tree").agg(F.count(F.lit(1)).alias("_n"), F.min(PLACE).alias("_first"))
    tree = Window.partitionBy("_tree")  # one row per part of the sorted table
    before = F.sum("_n").over(tree.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(PART, "_tree", "_first", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_n").over(tree).alias("_of"))
    return placed.join(runs, [PART, "_tree"]).withColumn("_at", F.col("_before") + F.col(PLACE) - F.col("_first")).drop(
        PART, PLACE, "_first", "_before")


def _climb(nodes: DataFrame) -> DataFrame:
    """Add each node's siblings up to its block's top as ``_steps``, and in the block's first row that top."""
    at, size = F.col("_at"), F.col("_of")
    block = Window.partitionBy("_tree", "_block").orderBy("_at")
    rows = nodes.withColumns({"_block": F.floor(at / _BLOCK), "_digest_0": F.col("_digest")})
    gaps = [ARITY**k for k in range(_LEVELS)]
    for k, gap in enumerate(gaps):
        own = F.col(f"_digest_{k}")
        rows = rows.withColumns({"_b2": F.lag(own, 2 * gap).over(block), "_b1": F.lag(own, gap).over(block),
                                 "_a1": F.lead(own, gap).over(block), "_a2": F.lead(own, 2 * gap).over(block)})
        slot = F.floor(at / gap) % ARITY
        before = F.when(slot == 1, F.col("_b1")).when(slot == 2, F.concat("_b2", "_b1"))
        after = F.when(slot == 0, F.concat(F.coalesce("_a1", F.lit("")), F.coalesce("_a2", F.lit("")))).when(slot == 1, F.col("_a1"))
        step = F.struct(F.coalesce(before, F.lit("")).alias("left"), F.coalesce(after, F.lit("")).alias("right"))
        # A level with one node is the top already; above it nothing is hashed.
        grows = size > gap
        rows = rows.withColumns({
            f"_step_{k}": F.when(grows & (at % gap == 0), F.array(step)).otherwise(F.array().cast(_STEPS)),
            f"_digest_{k + 1}": F.when(at % (gap * ARITY) == 0, F.when(grows, digest(own, F.col("_a1"), F.col("_a2"))).otherwise(own)),
        }).drop("_b2", "_b1", "_a1", "_a2", f"_digest_{k}")
    rows = rows.withColumn("_steps", F.col(f"_step_{_LEVELS - 1}"))
    for k in range(_LEVELS - 2, -1, -1):
        # The parent stands in the row of the run's first child.
        gap, above = gaps[k + 1], F.col("_steps")
        slot = F.floor(at / gaps[k]) % ARITY
        rows = rows.withColumns({"_p1": F.lag(above, gaps[k]).over(block), "_p2": F.lag(above, 2 * gaps[k]).over(block)})
        parent = F.when(slot == 0, above).when(slot == 1, F.col("_p1")).otherwise(F.col("_p2"))
        rows = rows.withColumn("_steps", F.when(at % gaps[k] == 0, F.concat(f"_step_{k}", parent))).drop("_p1", "_p2")
    return rows.withColumnRenamed(f"_digest_{_LEVELS}", "_top").drop(*[f"_step_{k}" for k in range(_LEVELS)])


def _levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables of blocks from the leaves up, each written once, and one row per tree with its top."""
    found = []
    while True:
        found.append(stored(_climb(nodes), "merkle"))
        nodes = found[-1].where(F.col("_at") % _BLOCK == 0).select(
            "_tree", F.col("_block").alias("_at"), F.ceil(F.col("_of") / _BLOCK).alias("_of"), F.col("_top").alias("_digest"))
        if (nodes.agg(F.max("_of")).first()[0] or 0) <= 1:
            return found, nodes


def _descend(levels: list[DataFrame], tops: DataFrame, carried: Sequence[str]) -> DataFrame:
    """The lowest level's rows with all their steps and the ``carried`` columns of ``tops``."""
    for rows in reversed(levels):
        above = tops.select(F.col("_tree"), F.col("_at").alias("_block"), F.col("_steps").alias("_more"), *carried)
        tops = rows.join(above, ["_tree", "_block"]).withColumn("_steps", F.concat("_steps", "_more")).drop("_more", "_block", "_top")
    return tops


def build_manifest(docs: DataFrame, received: Mapping[str, str] | None = None, fields: Sequence[str] = FIELDS) -> DataFrame:
    """(doc_id, leaf, subroot, root, steps, received_leaf) for every row of ``docs``.

    ``steps`` are the siblings from the leaf up to the root, as digests to the left and to the right.
    Where ``docs`` also holds the columns of a copy to check, ``received`` names them by the field that
    each stands for, and ``received_leaf`` is the copy's digest; without it that equals ``leaf``.

    Null values and empty texts have digests of their own, and a null source is a source, the first.
    Rows with equal ids are ordered by their digest, null ids first; repeated rows are leaves of their own.
    Texts of any length are hashed whole.  An empty table gives no rows.  Other columns are ignored.
    """
    copy = received or {}
    leaves = docs.select(
        F.col("doc_id"),
        # Null comes first, then sources by their bytes.
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("_tree"),
        leaf_digest([F.col(f) for f in fields]).alias("_digest"),
        leaf_digest([F.col(copy.get(f, f)) for f in fields]).alias("_received"),
    )
    levels, subroots = _levels(_numbered(stored(leaves, "merkle"), ["doc_id", "_digest"]))
    sources = subroots.select(F.lit("").alias("_tree"), F.col("_tree").alias("_source"), "_digest")
    upper, root = _levels(_numbered(stored(sources, "merkle"), ["_source"]))
    root = root.select("_tree", "_at", F.array().cast(_STEPS).alias("_steps"), F.col("_digest").alias("root"))
    tops = _descend(upper, root, ["root"]).select(
        F.col("_source").alias("_tree"), F.lit(0).cast("long").alias("_at"), "_steps", F.col("_digest").alias("subroot"), "root")
    return _descend(levels, tops, ["subroot", "root"]).select(
        "doc_id", F.col("_digest").alias("leaf"), "subroot", "root", F.col("_steps").alias("steps"), F.col("_received").alias("received_leaf"))


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(steps, leaf, lambda below, step: digest(step["left"], below, step["right"]))


def proof_digest(steps: Column) -> Column:
    """Digest of all siblings, level by level from the leaf up."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def check_copies(docs: DataFrame, received: Mapping[str, str]) -> DataFrame:
    """Per document its digests, its proof's digest, and whether the received copy leads to the root.

    ``docs`` and ``received`` are as in ``build_manifest``, which says what odd rows give.
    """
    built = build_manifest(docs, received)
    folded = built.withColumn("folded_root", folded_root(F.col("received_leaf"), F.col("steps")))
    return folded.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("steps")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
