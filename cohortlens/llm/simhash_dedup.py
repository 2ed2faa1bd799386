"""Near-duplicate documents by the distance of their SimHash fingerprints.

Two fingerprints that differ in few bits agree on several of the blocks they
are split into. Fingerprints are therefore joined on every choice of that many
blocks, and only those that meet are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import components
from cohortlens.llm.tables import keep_rows, lookup, stored, utf8

WORDS = 4
DISTANCE = 4
SEED = 42
# Pairs agree on this many blocks at least; the other blocks may differ in one bit each.
SHARED_BLOCKS = 3
# Fuller buckets are split by more blocks. At 16 or more the splitting ends before the bits run out.
LARGEST_BUCKET = 4096


def fingerprint(text: bytes, width: int = WORDS, seed: int = SEED) -> int:
    """The 64-bit SimHash of a text's word shingles: a bit is set if it is in over half of their hashes.

    A text of fewer words than ``width`` is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    width = min(width, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    total, bits = 0, np.zeros(64, np.int64)
    while (hashes := np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, 2**16), repeat(seed)), np.uint64)).size:
        total += hashes.size
        bits += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > total, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, width: int = WORDS, seed: int = SEED) -> Column:
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, width, seed) for t in utf8(texts)], pa.int64())

    return of(text)


def block_masks(free: int, distance: int) -> list[int]:
    """Masks of each choice of blocks on which fingerprints may agree, of the bits set in ``free``."""
    bits = [1 << i for i in range(64) if free >> i & 1]
    blocks = [sum(x.tolist()) for x in np.array_split(np.array(bits, object), distance + SHARED_BLOCKS)]
    return [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >> 63 else mask


def _deal(distance: int):
    """Each fingerprint once for each choice of blocks, with the bits of those blocks."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fixed, prints = (x.to_numpy() for x in batch.columns)
            for mask in np.unique(fixed).tolist():
                here = prints[fixed == mask]
                for more in block_masks(~mask % 2**64, distance):
                    finer = np.int64(_signed(mask % 2**64 | more))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(here.size, finer)), pa.array(here & finer), pa.array(here)], ["mask", "bits", "print"])

    return deal


def bucket_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of a bucket that are connected by close pairs, without listing all pairs."""
    links, waiting = [], []
    while prints.size or waiting:
        if not waiting:
            waiting, prints = [prints[0]], prints[1:]
        at = waiting.pop()
        close = np.bitwise_count((prints ^ at).view(np.uint64)) <= distance
        links += [(int(at), int(x)) for x in prints[close]]
        waiting += list(prints[close])
        prints = prints[~close]
    return links


def _link(distance: int, largest: int):
    """Links of each bucket; of a bucket over ``largest``, its fingerprints with their mask."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, skipped = np.empty((3, 0), np.int64), None
        for batch in (*batches, None):
            rows = held if batch is None else np.hstack([held, np.stack([x.to_numpy() for x in batch.columns])])
            starts = np.flatnonzero(np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)]) if rows.size else np.empty(0, int)
            ends = np.r_[starts[1:], rows.shape[1]] if starts.size else starts
            links, full = [], []
            whole = len(starts) - (batch is not None)
            sizes, nth = ends - starts, np.arange(len(starts))
            # The first bucket may be the rest of an overfull one, which is passed on however small.
            rest = (nth == 0) & (starts.size > 0 and tuple(rows[:2, 0]) == skipped)
            # Most buckets hold one fingerprint or two.
            two = np.flatnonzero((sizes == 2) & (nth < whole) & ~rest)
            pairs = rows[2, starts[two]], rows[2, starts[two] + 1]
            close = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= distance
            links += zip(pairs[0][close].tolist(), pairs[1][close].tolist())
            for k in np.flatnonzero((sizes > 2) | (nth >= whole) | rest):
                bucket = rows[:, starts[k] : ends[k]]
                key = tuple(bucket[:2, 0])
                if key == skipped or bucket.shape[1] > largest:
                    full.append(bucket[[0, 2]])
                    skipped = key
                    held = rows[:, :0]
                elif k < whole:
                    links += bucket_links(bucket[2], distance)
                else:
                    held = bucket
            if whole == len(starts):
                held = rows[:, :0]
            if links:
                a, b = np.array(links, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.nulls(a.size, pa.int64()), pa.array(a), pa.array(b)], ["mask", "print", "other"])
            for masks, prints in full:
                yield pa.RecordBatch.from_arrays([pa.array(masks), pa.array(prints), pa.nulls(prints.size, pa.int64())], ["mask", "print", "other"])

    return link


def close_links(prints: DataFrame, distance: int = DISTANCE, largest: int = LARGEST_BUCKET) -> DataFrame:
    """Links between distinct fingerprints (``print``) that connect whatever pairs within ``distance`` connect."""
    found = None
    open_ = prints.select(F.lit(0).cast("long").alias("mask"), "print")
    while True:
        dealt = open_.mapInArrow(_deal(distance), "mask long, bits long, print long")
        buckets = dealt.repartition("mask", "bits").sortWithinPartitions("mask", "bits", "print")
        level = stored(buckets.mapInArrow(_link(distance, largest), "mask long, print long, other long"))
        links = level.filter("other is not null").select("print", "other")
        found = links if found is None else found.union(links)
        open_ = level.filter("other is null").select("mask", "print").distinct()
        if open_.isEmpty():
            return found


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WORDS, distance: int = DISTANCE) -> DataFrame:
    """For each row of ``docs``: its id, ``print``, ``text_hash``, ``group`` and ``first_id``.

    Documents within ``distance`` bits of each other are linked; linked
    documents form a group, directly or through others. ``group`` is a
    fingerprint that stands for the group and ``first_id`` its smallest id,
    null if none has one. Null and empty texts have fingerprint 0 and are
    linked like others. Repeated rows are listed as often as they occur.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), fingerprints(F.col(text_col), width).alias("print"), F.xxhash64(text_col).alias("text_hash"))
    rows = stored(rows)
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("first")))
    roots = components(close_links(prints.select("print"), distance))
    grouped = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").select("print", "first", F.coalesce("root", "print").alias("group"))
    firsts = grouped.groupBy("group").agg(F.min("first").alias("first_id"))
    grouped = lookup(grouped.drop("first"), firsts, "group", F.col("print"))
    return lookup(rows, grouped, "print", F.col("id")).withColumnRenamed("id", id_col)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WORDS, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one row for each group of near-duplicates: that with the smallest id."""
    found = near_duplicates(docs, id_col, text_col, width, distance)
    first = F.min(F.struct(F.col(id_col).isNull(), F.col(id_col).alias("id"), "text_hash")).alias("first")
    kept = found.groupBy("group").agg(first).select("first.id", "first.text_hash")
    return keep_rows(docs, [F.col(id_col), F.xxhash64(text_col)], kept)
