"""A Merkle manifest of a table: one digest that vouches for every row.

The rows of each group are the leaves of a tree, in the order of their ids,
and the groups' roots those of a last tree. A leaf's place is the number of
smaller ids in its group. It is not found by sorting: the ids set bits in
64-bit words, a directory adds up the bits of the words before each word, and
the bits before an id in its own word give the rest. The nodes then lie in
arrays, keyed by group and place, and each round turns an array into one node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.tables import lookup, running_total, stored

# Nodes of an array, and words or lists of words that are added up together, as powers of two.
ARRAY_BITS = 10
DIRECTORY_BITS = 8
LONE, LEFT, RIGHT = b".", b"<", b">"


def leaf(*columns: str | Column) -> Column:
    """The digest of a row: SHA-256 over each value's length in bytes and text; a null is a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256))


def _digest(*nodes: bytes) -> bytes:
    """A node over others, which are hashed as hexadecimal text."""
    return hashlib.sha256(b"".join(nodes).hex().encode()).digest()


def _levels(nodes: Sequence[bytes], size: int, most: int) -> list[list[bytes]]:
    """An array of a tree with ``size`` nodes and the levels above it, ``most`` or up to the root."""
    levels = [list(nodes)]
    for _ in range(min(most, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([_digest(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def _paths(nodes: Sequence[bytes], size: int, most: int, above: bytes) -> list[bytes]:
    """What each node of an array is joined with on its way up: a side and a digest for each level."""
    levels = _levels(nodes, size, most)
    paths = []
    for at in range(len(nodes)):
        steps = []
        for level in levels[:-1]:
            beside = at ^ 1
            steps.append((LEFT if at & 1 else RIGHT) + level[beside] if beside < len(level) else LONE)
            at >>= 1
        paths.append(b"".join(steps) + above)
    return paths


def _steps(proof: bytes) -> Iterator[tuple[bytes, bytes]]:
    at = 0
    while at < len(proof):
        side, at = proof[at : at + 1], at + 1
        if side == LONE:
            yield side, b""
        else:
            yield side, proof[at : at + 32]
            at += 32


@F.arrow_udf(T.BinaryType())
def _top(nodes: pa.Array, sizes: pa.Array, most: pa.Array) -> pa.Array:
    return pa.array([_levels(*x)[-1][0] for x in zip(nodes.to_pylist(), sizes.to_pylist(), most.to_pylist(), strict=True)], pa.binary())


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def _proofs(nodes: pa.Array, sizes: pa.Array, most: pa.Array, above: pa.Array) -> pa.Array:
    return pa.array([_paths(*x) for x in zip(*(c.to_pylist() for c in (nodes, sizes, most, above)), strict=True)], pa.list_(pa.binary()))


@F.arrow_udf(T.BinaryType())
def folded_root(leaves: pa.Array, proofs: pa.Array) -> pa.Array:
    """The root that a leaf's digest leads to with the proof of its place; null where either is null."""
    roots = []
    for node, proof in zip(leaves.to_pylist(), proofs.to_pylist(), strict=True):
        if node is not None and proof is not None:
            for side, beside in _steps(proof):
                node = _digest(beside, node) if side == LEFT else _digest(node, beside)
        roots.append(None if proof is None else node)
    return pa.array(roots, pa.binary())


@F.arrow_udf(T.BinaryType())
def proof_digest(proofs: pa.Array) -> pa.Array:
    """One digest over the digests of a proof, from the leaf upwards."""
    return pa.array([None if p is None else _digest(*(beside for _, beside in _steps(p))) for p in proofs.to_pylist()], pa.binary())


def places(ids: DataFrame) -> DataFrame:
    """``tree``, ``word``, ``bits`` and ``before``: which ids of each tree a word of 64 has, and how many are smaller than all of them.

    Counts are added up within lists of words, then of lists, and so on, so no
    task holds more than one list, however many ids a tree has.
    """
    set_bit = F.expr("shiftleft(1L, CAST(id & 63 AS INT))")
    words = stored(ids.groupBy("tree", F.shiftright("id", 6).alias("word")).agg(F.bit_or(set_bit).alias("bits")))
    counts = [words.select("tree", F.col("word").alias("list0"), F.bit_count("bits").cast("long").alias("n"))]
    lowest, highest = words.agg(F.min("word"), F.max("word")).first()
    while lowest is not None and highest - lowest >= 2**DIRECTORY_BITS:
        lowest, highest = lowest >> DIRECTORY_BITS, highest >> DIRECTORY_BITS
        k = len(counts)
        parents = counts[-1].groupBy("tree", F.shiftright(f"list{k - 1}", DIRECTORY_BITS).alias(f"list{k}"))
        counts.append(stored(parents.agg(F.sum("n").alias("n"))))
    earlier = lambda *within: F.coalesce(F.sum("n").over(Window.partitionBy("tree", *within).orderBy(own).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    own = f"list{len(counts) - 1}"
    before = counts[-1].select("tree", own, earlier().alias("before"))
    for k in range(len(counts) - 2, -1, -1):
        own, parent = f"list{k}", f"list{k + 1}"
        level = counts[k].withColumn(parent, F.shiftright(own, DIRECTORY_BITS)).withColumn("earlier", earlier(parent))
        before = level.join(before, ["tree", parent]).select("tree", own, (F.col("before") + F.col("earlier")).alias("before"))
    return words.join(before.withColumnRenamed("list0", "word"), ["tree", "word"])


def grow(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The proofs of all nodes (``tree``, ``slot``, ``proof``) and the ``top`` of each tree.

    ``nodes`` has ``tree``, ``slot`` (from 0, without gaps), ``digest`` and
    ``size``, the number of nodes of the tree.
    """
    in_order = F.array_sort(F.collect_list(F.struct("slot", "digest")))["digest"]
    arrays = stored(nodes.groupBy("tree", "size", F.shiftright("slot", ARRAY_BITS).alias("array")).agg(in_order.alias("nodes")))
    above = arrays.select("tree", F.col("array").alias("slot"), _top("nodes", "size", F.lit(ARRAY_BITS)).alias("digest"), F.ceil(F.col("size") / 2**ARRAY_BITS).alias("size"))
    if (arrays.agg(F.max("array")).first()[0] or 0) > 0:
        paths, tops = grow(stored(above))
    else:
        tops = stored(above.select("tree", F.col("digest").alias("top")))
        paths = tops.select("tree", F.lit(0).cast("long").alias("slot"), F.lit(b"").alias("proof"))
    found = arrays.join(paths.withColumnRenamed("slot", "array"), ["tree", "array"]).select("tree", "array", F.posexplode(_proofs("nodes", "size", F.lit(ARRAY_BITS), "proof")).alias("at", "proof"))
    return found.select("tree", (F.shiftleft("array", ARRAY_BITS) + F.col("at")).alias("slot"), "proof"), tops


def manifest(leaves: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf") -> DataFrame:
    """``leaves`` with each row's ``slot`` in its group, its ``proof``, the group's ``subroot`` and the ``root`` of all.

    Every two neighbouring nodes are hashed to one, a node left over alone,
    until one is left. Groups are in the order of their names, null first.
    An id stands for one row of its group. Rows that repeat it share its place;
    where their leaves differ, the smallest is in the tree, and the others'
    leaves do not lead to the root. Rows without an id are in no tree: the new
    columns are null. So is an empty table's root, as it has no rows. Columns
    already named like a new one are replaced.
    """
    new = ("slot", "proof", "subroot", "root")
    # A group without a name sorts before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))
    rows = leaves.select(F.struct(*(c for c in leaves.columns if c not in new)).alias("row"), tree.alias("tree"), F.col(id_col).cast("long").alias("id"), F.col(leaf_col).alias("digest"))
    rows = stored(rows)
    words = places(rows.filter("id IS NOT NULL").select("tree", "id"))
    smaller = F.bit_count(F.expr("bits & ~shiftleft(-1L, CAST(id & 63 AS INT))"))
    placed = stored(rows.withColumn("word", F.shiftright("id", 6)).join(words, ["tree", "word"], "left").select("row", "tree", "digest", (F.col("before") + smaller).alias("slot")))

    sizes = words.groupBy("tree").agg(F.sum(F.bit_count("bits")).alias("size"))
    nodes = placed.filter("slot IS NOT NULL").groupBy("tree", "slot").agg(F.min("digest").alias("digest"))
    proofs, subroots = grow(lookup(nodes, sizes, "tree", F.col("slot")))
    one = F.lit("").alias("tree")
    ranked = stored(running_total(subroots.withColumn("one", F.lit(1)), ["tree"], "one", "slot"))
    above, top = grow(ranked.select(one, "slot", F.col("top").alias("digest"), F.lit(ranked.count()).cast("long").alias("size")))
    root = F.lit(bytes(top.first().top)) if top.count() else F.lit(None).cast("binary")
    tops = ranked.join(above.select("slot", "proof"), "slot").select("tree", F.col("top").alias("subroot"), root.alias("root"), F.col("proof").alias("last"))
    found = lookup(placed.join(proofs, ["tree", "slot"], "left"), tops, "tree", F.col("slot"))
    proof, subroot, root = F.concat("proof", "last").alias("proof"), F.when(F.col("slot").isNotNull(), F.col("subroot")).alias("subroot"), F.when(F.col("slot").isNotNull(), F.col("root")).alias("root")
    return found.select(*(F.col("row")[c].alias(c) for c in leaves.columns if c not in new), "slot", proof, subroot, root)
