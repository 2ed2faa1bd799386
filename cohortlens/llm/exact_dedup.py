"""Exact deduplication by merging sorted runs of text digests in a tree.

Every input partition holds a run of digests. In each round ``fan_in`` nodes
exchange the parts of their runs, so that every node is left with a narrower
range of digests, and merge what they receive, keeping one entry per text.
After the last round each text's entry lies in one node, and no node has held
more than its share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.tables import keep_rows, lookup, stored, utf8

# SHA-256, then the length and an independent hash that verify it.
KEY_BYTES = 32 + 8 + 8
NO_ID = -(2**63)


def text_key(text: bytes) -> bytes:
    """What identifies a text: equal texts but for the case of A-Z, and only they, have equal keys."""
    text = text.lower()
    return hashlib.sha256(text).digest() + len(text).to_bytes(8, "big") + xxhash.xxh64_digest(text)


@F.arrow_udf(T.BinaryType())
def text_keys(texts: pa.Array) -> pa.Array:
    return pa.array([text_key(t) for t in utf8(texts)], pa.binary())


def _merge_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for each node and key of rows sorted by them: the largest id and the number of rows."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        node, key, best, size = batch.columns
        node, best, size = (x.to_numpy() for x in (node, best, size))
        digits = np.frombuffer(b"".join(key.to_pylist()), np.uint8).reshape(-1, KEY_BYTES)
        first = np.flatnonzero(np.r_[True, (node[1:] != node[:-1]) | (digits[1:] != digits[:-1]).any(axis=1)])
        merged = pa.RecordBatch.from_arrays(
            [pa.array(node[first]), key.take(pa.array(first)), pa.array(np.maximum.reduceat(best, first)), pa.array(np.add.reduceat(size, first))],
            schema=batch.schema,
        )
        held = merged.slice(len(first) - 1)
        yield merged.slice(0, len(first) - 1)
    if held is not None:
        yield held


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 8) -> DataFrame:
    """For each row of ``docs``: its id, ``key``, ``keep_id`` and ``group_size``.

    Texts are equal if identical after lower-casing A-Z; a null text is empty.
    ``keep_id`` is the largest id of the group, null only if none has an id.
    Rows that repeat an id are counted one by one. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_keys(F.col(text_col)).alias("key"))
    rows = stored(rows.withColumn("node", F.spark_partition_id().cast("long")))
    nodes = (rows.agg(F.max("node")).first()[0] or 0) + 1
    merged = "node long, key binary, best long, size long"
    runs = rows.select("node", "key", F.coalesce("id", F.lit(NO_ID)).alias("best"), F.lit(1).cast("long").alias("size"))
    runs = runs.sortWithinPartitions("node", "key").mapInArrow(_merge_run, merged)
    place = F.conv(F.hex(F.substring("key", 1, 7)), 16, 10).cast("long")
    step = 1
    while step == 1 or step < nodes:
        # The digit of the node's number that stands for this round becomes the key's.
        digit = lambda number, step=step: F.pmod(F.floor(number / step), F.lit(fan_in))
        runs = runs.withColumn("node", (F.col("node") + (digit(place) - digit(F.col("node"))) * step).cast("long"))
        runs = runs.repartition(nodes, "node").sortWithinPartitions("node", "key").mapInArrow(_merge_run, merged)
        step *= fan_in
    groups = runs.select("key", F.nullif("best", F.lit(NO_ID)).alias("keep_id"), F.col("size").alias("group_size"))
    return lookup(rows.drop("node"), groups, "key", F.col("id")).withColumnRenamed("id", id_col)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each text: that with the largest id, and one of the rows that repeat it."""
    found = exact_duplicates(docs, id_col, text_col)
    kept = found.filter(F.col(id_col).eqNullSafe(F.col("keep_id"))).select(id_col, "key").distinct()
    return keep_rows(docs, [F.col(id_col), text_keys(F.col(text_col))], kept)
