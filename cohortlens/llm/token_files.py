"""Token ids of a corpus as one long sequence on disk.

The sequence is cut into blocks of a fixed number of ids. The four bytes of
an id go to four planes, so that bytes of equal weight lie side by side, and
every plane is compressed on its own. Each block says which documents it holds
and where it starts, so that documents, and any part of the sequence, can be
read without the blocks before them.

A folder of such files has two Parquet tables. ``blocks`` has one row per
block: its writer's number ``part``, its first id's place ``at`` among that
writer's ids, the number of ids ``n``, their ``planes``, and the ``documents``
in it. ``parts`` says how many ids the writers before each one have written.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

BLOCK_IDS = 2**16
MEMORY = 400_000
BYTES = 4

PIECE = pa.struct([("id", pa.int64()), ("first", pa.int64()), ("size", pa.int64()), ("skip", pa.int64()), ("n", pa.int64())])
BLOCKS = pa.schema([("part", pa.int32()), ("at", pa.int64()), ("n", pa.int32()), ("planes", pa.list_(pa.binary())), ("documents", pa.list_(PIECE))])
BLOCKS_SQL = "part int, at long, n int, planes array<binary>, documents array<struct<id: long, first: long, size: long, skip: long, n: long>>"
PIECES = pa.schema([("part", pa.int32()), ("id", pa.int64()), ("first", pa.int64()), ("size", pa.int64()), ("skip", pa.int64()), ("ids", pa.binary())])
PIECES_SQL = "part int, id long, first long, size long, skip long, ids binary"

# A byte-level tokenizer never joins a space to the word before it, so a text may be cut between them.
# Nor does it join letters to what follows them, so a plain word is a unit of its own.
UNIT = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^\x00-\x7f])|\s*\S+(?:[^\S\t-\r ]\s*\S*)*|\s+")
PLAIN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Such a tokenizer's model reads a character for each byte: the same one in Latin-1 if that can be seen, else one from U+0100 on.
UNSEEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
ALPHABET = {b: 256 + i for i, b in enumerate(UNSEEN)}
SPACE = chr(ALPHABET[ord(" ")])


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder(dict):
    """A byte-level tokenizer that remembers the ids of words it has met lately: they are its items."""

    def __init__(self, definition: str) -> None:
        # Spark runs a task for each core; threads of the tokenizer's own would only add work and memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model

    def __missing__(self, unit: str) -> bytes:
        if PLAIN.fullmatch(unit):
            # Of the bytes of ASCII words, only the space has another character.
            seen = unit.replace(" ", SPACE) if unit.isascii() else unit.encode().decode("latin-1").translate(ALPHABET)
            ids = [token.id for token in self.model.tokenize(seen)]
        else:
            ids = self.tokenizer.encode(unit, add_special_tokens=False).ids
        self[unit] = found = b"".join([i.to_bytes(BYTES, "little") for i in ids])
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        if len(self) > MEMORY:
            self.clear()
        return b"".join(map(self.__getitem__, UNIT.findall(text)))


def pack(ids: bytes) -> list[bytes]:
    """The planes of ids, each compressed."""
    return [pa.compress(plane.tobytes(), codec="zstd", asbytes=True) for plane in np.frombuffer(ids, np.uint8).reshape(-1, BYTES).T]


def unpack(planes: list[bytes], n: int) -> bytes:
    return np.stack([np.frombuffer(pa.decompress(p, n, codec="zstd", asbytes=True), np.uint8) for p in planes], axis=1).tobytes()


def _writer(definition: str, end_id: int, block_ids: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, size = TextEncoder(definition), end_id.to_bytes(BYTES, "little"), block_ids * BYTES
        held, documents, at, part = bytearray(), [], 0, 0

        def block(ids: bytes) -> pa.RecordBatch:
            row = {"part": part, "at": at, "n": len(ids) // BYTES, "planes": pack(ids), "documents": documents}
            return pa.RecordBatch.from_pylist([row], schema=BLOCKS)

        for batch in batches:
            for i in range(batch.num_rows):
                part, doc, text = (column[i].as_py() for column in batch.columns)
                ids = encoder.encode(text or "") + end
                first, skip = at + len(held) // BYTES, 0
                while skip < len(ids):
                    taken = ids[skip : skip + size - len(held)]
                    documents.append({"id": doc, "first": first, "size": len(ids) // BYTES, "skip": skip // BYTES, "n": len(taken) // BYTES})
                    held += taken
                    skip += len(taken)
                    if len(held) == size:
                        yield block(bytes(held))
                        at, documents = at + block_ids, []
                        held.clear()
        if held:
            yield block(bytes(held))

    return write


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", block_ids: int = BLOCK_IDS) -> None:
    """Write the ids of all texts to the new folder ``path``, in the order of the documents' ids.

    ``tokenizer`` is the file of a byte-level tokenizer. ``end_id`` follows each
    text; a null or empty text is an ``end_id`` alone. Documents without an id
    come first; rows that repeat an id are all written, in an order given by
    their texts. An empty table gives a folder without blocks.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("order"))
    dealt = rows.repartitionByRange("id", "order").sortWithinPartitions("id", "order").select(F.spark_partition_id().alias("part"), "id", "text")
    dealt.mapInArrow(_writer(definition, end_id, block_ids), BLOCKS_SQL).write.option("compression", "none").parquet(f"{path}/blocks")
    spark = docs.sparkSession
    written = spark.read.schema(BLOCKS_SQL).parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n").alias("n"))
    # One row per writer.
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    written.select("part", F.coalesce(earlier, F.lit(0)).alias("start")).write.parquet(f"{path}/parts")


def _reader(whole: bool):
    """Reads the documents that lie whole in a block, or the pieces of the others."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, n, planes, documents = (column[i].as_py() for column in batch.columns)
                ids, end, found = unpack(planes, n), 0, []
                for d in documents:
                    start, end = end, end + d["n"] * BYTES
                    if whole == (d["n"] == d["size"]):
                        found.append({"part": part, **{k: d[k] for k in ("id", "first", "size", "skip")}, "ids": ids[start:end]})
                yield pa.RecordBatch.from_pylist(found, schema=PIECES)

    return read


@F.arrow_udf(T.BinaryType())
def _joined(pieces: pa.Array) -> pa.Array:
    return pa.array([b"".join(p) for p in pieces.to_pylist()], pa.binary())


def read_token_ids(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of a folder: their id, ``start`` (ids before theirs), ``n_tokens`` and ``ids``, little-endian 32-bit numbers."""
    blocks = spark.read.schema(BLOCKS_SQL).parquet(f"{path}/blocks").select("part", "n", "planes", "documents")
    whole = blocks.mapInArrow(_reader(True), PIECES_SQL).drop("skip")
    pieces = blocks.mapInArrow(_reader(False), PIECES_SQL).groupBy("part", "id", "first", "size")
    joined = pieces.agg(_joined(F.array_sort(F.collect_list(F.struct("skip", "ids")))["ids"]).alias("ids"))
    parts = spark.read.schema("part int, start long").parquet(f"{path}/parts")
    return whole.union(joined).join(parts, "part").select(F.col("id").alias(id_col), (F.col("start") + F.col("first")).alias("start"), F.col("size").alias("n_tokens"), "ids")
