"""SentencePiece encoding and decoding of texts of any length.

Byte-pair merging decides a text as a whole, but its result can be told from
neighbours alone: a chain of pieces is the encoding exactly if merging any two
neighbours anew gives the same two. Encoding is thus a search for the one path
through the pieces on which every step is allowed (worth 0, others minus
infinity). A giant text is cut into chunks. Each chunk yields a matrix: for
every piece that may lie across its start, the pieces that may then lie across
its end. The matrices are combined in the (max, +) algebra, which fixes the
piece at every cut, and each chunk is then read back on its own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import stored

SPACE = "▁"
CHUNK = 16_384
MEMORY = 150_000
# Runs below this length are merged outright, which takes time with the square of their length, and remembered.
SHORT = 64
NEVER = float("-inf")

PARTS = pa.schema([("key", pa.int64()), ("chunk", pa.int32()), ("part", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
CELL = pa.struct([("a", pa.int32()), ("from", pa.string()), ("b", pa.int32()), ("to", pa.string()), ("worth", pa.float64())])
MATRICES = pa.schema([("key", pa.int64()), ("chunk", pa.int32()), ("matrix", pa.list_(CELL))])
STATES = pa.list_(pa.struct([("chunk", pa.int32()), ("entry", pa.int32()), ("before", pa.string()), ("leave", pa.int32()), ("last", pa.string())]))

# A piece across a cut: how far it reaches beyond, and its text; (0, "") where pieces cannot cross.
State = tuple[int, str]
Matrix = dict[State, dict[State, float]]
OPEN: State = (0, "")


class PieceModel:
    """The pieces of a byte-pair SentencePiece model with byte fallback, and the search for a text's pieces."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        usable = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in usable}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.spelled = {piece: i.to_bytes(4, "little") for piece, i in self.ids.items()}
        self.bytes = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.bytes[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.byte_ids.items():
            self.bytes[i] = bytes([byte])
        if len(self.byte_ids) < 256 or any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the model must have byte fallback and spaces only at the start of pieces")
        self.longest = max(map(len, self.ids))
        lengths: dict[str, set[int]] = {}
        for piece in self.ids:
            # By the first three characters; pieces of one and two may start there as well.
            short = {1, 2} if piece[:2] in self.ids else {1}
            lengths.setdefault(piece[:3], set(short)).add(len(piece))
        self.lengths = {start: sorted(found, reverse=True) for start, found in lengths.items()}
        self.joined = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        alone = "".join(re.escape(c) for c in map(chr, range(32)) if not any(c in p for p in self.ids if len(p) > 1))
        # Runs that no piece crosses the ends of.
        self.run = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone}]" if alone else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self._prepare()

    def _prepare(self) -> None:
        self.allowed = lru_cache(MEMORY)(lambda a, b: self.merge(a + b) == [a, b])
        self.known = _Runs(self)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("allowed", "known")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self._prepare()

    def merge(self, text: str) -> list[str]:
        """Byte-pair merging of a short text: the best pair first, the leftmost of equals."""
        parts, worth = list(text), self.scores.get
        scores = [worth(text[i : i + 2], NEVER) for i in range(len(text) - 1)]
        while scores and (best := max(scores)) > NEVER:
            i = scores.index(best)
            joined = parts[i] = parts[i] + parts.pop(i + 1)
            del scores[i]
            if i:
                scores[i - 1] = worth(parts[i - 1] + joined, NEVER)
            if i < len(scores):
                scores[i] = worth(joined + parts[i + 1], NEVER)
        return parts

    def forward(self, text: str, at: int, piece: str, end: int) -> dict[int, str]:
        """The piece that ends at each place up to ``end``, on the path that has ``piece`` before ``at``."""
        last, ids, allowed = {at: piece}, self.ids, self.allowed
        for stop in range(at + 1, end + 1):
            for start in range(max(at, stop - self.longest), stop):
                found = text[start:stop]
                if (found in ids or stop - start == 1) and start in last and (not last[start] or allowed(last[start], found)):
                    last[stop] = found
                    break
        return last

    def spell(self, pieces: list[str]) -> bytes:
        """The ids of pieces as 32-bit numbers; an unknown character becomes its bytes."""
        return b"".join([self.spelled.get(p) or b"".join(self.byte_ids[b].to_bytes(4, "little") for b in p.encode()) for p in pieces])

    def trace(self, text: str, at: int, piece: str, end: int) -> bytes:
        """The ids of the path from ``at``, where ``piece`` ends, to ``end``.

        Long pieces are tried first. Only one path leads to any place, so a
        place that has led nowhere is not tried again.
        """
        parts, dead, ids, allowed, lengths, below = [piece], set(), self.ids, self.allowed, self.lengths, end + 1
        while at < end:
            last = parts[-1]
            for n in lengths.get(text[at : at + 3]) or lengths.get(text[at : at + 2], (1,)):
                stop = at + n
                if n < below and stop <= end and stop not in dead:
                    found = text[at:stop]
                    if (found in ids or n == 1) and (not last or allowed(last, found)):
                        parts.append(found)
                        at, below = stop, end + 1
                        break
            else:
                dead.add(at)
                below = len(parts.pop())
                at -= below
        return self.spell(parts[1:])

    def free(self, text: str, i: int) -> bool:
        """Whether pieces cannot cross ``i``."""
        return i in (0, len(text)) or self.run.match(text, i - 1).end() == i

    def cuts(self, text: str, start: int, end: int) -> list[int]:
        """Places from ``start`` to ``end`` that pieces cannot cross, whatever stands further left."""
        first = next((i for i in range(start, end + 1) if self.free(text, i)), None)
        return [] if first is None else [first, *(m.end() for m in self.run.finditer(text, first, end) if self.free(text, m.end()))]

    def encode(self, text: str) -> bytes:
        """The ids of a text in one chunk."""
        return b"".join(map(self.known.__getitem__, self.run.findall(SPACE + text.replace(" ", SPACE)))) if text else b""

    # Chunks: ``text`` holds the chunk from ``start`` to ``end`` and what pieces may reach on both sides.

    def entries(self, text: str, start: int) -> list[State]:
        if self.free(text, start):
            return [OPEN]
        spans = ((a, b) for a in range(max(0, start - self.longest), start) for b in range(start, min(len(text), a + self.longest) + 1))
        return [(b - start, text[a:b]) for a, b in spans if text[a:b] in self.ids or b - a == 1]

    def exits(self, text: str, at: int, piece: str, end: int) -> dict[State, float]:
        if self.free(text, end):
            return {OPEN: 0.0} if end in self.forward(text, at, piece, end) else {}
        last = self.forward(text, at, piece, min(len(text), end + self.longest))
        return {(stop - end, p): 0.0 for stop, p in last.items() if stop >= end > stop - len(p)}

    def transfer(self, text: str, start: int, end: int) -> Matrix:
        """For each piece across the start of a chunk, those that may follow across its end."""
        free = self.cuts(text, start, end)
        entries = self.entries(text, start)
        if not free:
            return {s: self.exits(text, start + s[0], s[1], end) for s in entries}
        after = self.exits(text, free[-1], "", end)
        return {s: after for s in entries if start + s[0] <= free[0] in self.forward(text, start + s[0], s[1], free[0])}

    def encode_chunk(self, text: str, start: int, end: int, entry: State, leave: State) -> bytes:
        """The ids after the piece ``entry`` up to the end of the piece ``leave``."""
        at, stop = start + entry[0], end + leave[0]
        free = [i for i in self.cuts(text, start, end) if at <= i <= stop]
        if not free:
            return self.trace(text, at, entry[1], stop)
        runs = (text[a:b] for a, b in zip(free, free[1:]))
        return self.trace(text, at, entry[1], free[0]) + b"".join(map(self.known.__getitem__, runs)) + self.trace(text, free[-1], "", stop)


class _Runs(dict):
    """The ids of runs met lately: when there are many, those not met again since the last time are forgotten."""

    def __init__(self, model: PieceModel) -> None:
        self.model, self.earlier = model, {}

    def __missing__(self, run: str) -> bytes:
        if len(self) >= MEMORY:
            self.earlier = dict(self)
            self.clear()
        ids = self.earlier.get(run)
        if ids is None:
            # No piece holds the two characters around a cut, so the parts are encoded alone.
            joined = self.model.joined
            cuts = [i for i in range(1, len(run)) if run[i - 1 : i + 1] not in joined]
            if cuts:
                ids = b"".join([self[run[a:b]] for a, b in zip([0, *cuts], [*cuts, len(run)])])
            elif len(run) < SHORT:
                ids = self.model.spell(self.model.merge(run))
            else:
                ids = self.model.trace(run, 0, "", len(run))
        if len(run) < SHORT:
            self[run] = ids
        return ids


def combine(a: Matrix, b: Matrix) -> Matrix:
    """The (max, +) product: what two neighbouring chunks do as one."""
    product: Matrix = {}
    for start, middle in a.items():
        row = product[start] = {}
        for state, worth in middle.items():
            for end, more in b.get(state, {}).items():
                row[end] = max(row.get(end, NEVER), worth + more)
    return product


def cut_states(matrices: list[Matrix]) -> list[State]:
    """The piece across each cut of a text, its start and end included."""
    first = {OPEN: matrices[0].get(OPEN, {})}
    upto = [{OPEN: {OPEN: 0.0}}, *accumulate([first, *matrices[1:]], combine)]
    states = [OPEN]
    for before, matrix in zip(upto[-2::-1], matrices[::-1], strict=True):
        reached = before[OPEN]
        states.append(max((s for s in reached if states[-1] in matrix.get(s, {})), key=lambda s: reached[s] + matrix[s][states[-1]]))
    return states[::-1]


def _lists(ids: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, model: PieceModel, text_col: str = "text", chunk: int = CHUNK) -> DataFrame:
    """``docs`` with ``token_ids`` in place of the text, one row per ``chunk`` of a text.

    Texts under ``2 * chunk`` characters have one chunk, numbered 0. The ids of
    a text's chunks in a row are those the model's own library gives for the
    whole text. A null or empty text has one chunk without ids. Repeated rows
    are encoded one by one; columns named ``chunk`` or ``token_ids`` are replaced.
    """
    if chunk <= 2 * model.longest:
        raise ValueError(f"chunks must be longer than {2 * model.longest} characters")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c not in (text_col, "chunk", "token_ids")]
    packed = docs.select(F.struct(*others, F.lit(0).alias("chunk")).alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    giant = F.length("text") >= 2 * chunk

    @F.arrow_udf("array<int>")
    def whole(texts: pa.Array) -> pa.Array:
        return _lists([shared.value.encode(t.as_py()) for t in texts])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = shared.value.longest + 1
        for batch in batches:
            for key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = SPACE + text.replace(" ", SPACE)
                starts = range(0, len(text) - chunk + 1, chunk)
                for k, start in enumerate(starts):
                    end = start + chunk if k + 1 < len(starts) else len(text)
                    left = min(start, reach)
                    part = text[start - left : end + reach]
                    yield pa.RecordBatch.from_pylist([{"key": key, "chunk": k, "part": part, "start": left, "end": left + end - start}], schema=PARTS)

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                found = shared.value.transfer(r["part"], r["start"], r["end"])
                flat = [(*a, *b, worth) for a, row in found.items() for b, worth in row.items()]
                yield pa.RecordBatch.from_pylist([{"key": r["key"], "chunk": r["chunk"], "matrix": [dict(zip(("a", "from", "b", "to", "worth"), x)) for x in flat]}], schema=MATRICES)

    @F.arrow_udf("array<struct<chunk: int, entry: int, before: string, leave: int, last: string>>")
    def solve(texts: pa.Array) -> pa.Array:
        solved = []
        for chunks in texts.to_pylist():
            found: list[Matrix] = []
            for c in chunks:
                found.append({})
                for x in c["matrix"]:
                    found[-1].setdefault((x["a"], x["from"]), {})[x["b"], x["to"]] = x["worth"]
            states = cut_states(found)
            solved.append([{"chunk": k, "entry": a[0], "before": a[1], "leave": b[0], "last": b[1]} for k, (a, b) in enumerate(zip(states, states[1:]))])
        return pa.array(solved, STATES)

    @F.arrow_udf("array<int>")
    def part_ids(parts: pa.Array) -> pa.Array:
        return _lists([shared.value.encode_chunk(r["part"], r["start"], r["end"], (r["entry"], r["before"]), (r["leave"], r["last"])) for r in parts.to_pylist()])

    short = packed.filter(~giant).select("row", F.lit(0).alias("chunk"), whole("text").alias("token_ids"))
    giants = stored(packed.filter(giant).withColumn("key", F.monotonically_increasing_id()))
    parts = giants.select("key", "text").mapInArrow(split, "key long, chunk int, part string, start int, end int")
    parts = stored(parts.repartition("key", "chunk"))
    flat = parts.mapInArrow(matrices, "key long, chunk int, matrix array<struct<a: int, from: string, b: int, to: string, worth: double>>")
    by_text = flat.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("chunk", "matrix"))).alias("chunks"))
    states = by_text.select("key", F.inline(solve("chunks")))
    found = parts.join(states, ["key", "chunk"]).select("key", "chunk", part_ids(F.struct("part", "start", "end", "entry", "before", "leave", "last")).alias("token_ids"))
    long = giants.select("key", "row").join(found, "key").select("row", "chunk", "token_ids")
    return short.union(long).select(*(F.col("row")[c].alias(c) for c in others), "chunk", "token_ids")


def spelled_out(pieces: list[bytes], ids: np.ndarray, first: bool = True) -> str:
    """The text of ids; the ``first`` chunk of a text begins with a space that is not part of it."""
    return b"".join(map(pieces.__getitem__, ids.tolist()))[first:].decode("utf-8", "replace")


def decode(spark: SparkSession, token_ids: Column, chunk: Column, model: PieceModel) -> Column:
    """The text of each chunk's ids; a text is that of its chunks in order. Null ids give null."""
    # Decoding needs no more than the bytes of each piece, and often runs beside encoding.
    shared = spark.sparkContext.broadcast(model.bytes)

    @F.arrow_udf("string")
    def text(ids: pa.Array, chunks: pa.Array) -> pa.Array:
        return pa.array((None if i is None else spelled_out(shared.value, i, k == 0) for i, k in zip(_arrays(ids), chunks.to_pylist())), pa.string())

    return text(token_ids, chunk)


def _arrays(lists: pa.ListArray) -> Iterator[np.ndarray | None]:
    values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    for start, end, valid in zip(ends, ends[1:], lists.is_valid().to_pylist()):
        yield values[start:end] if valid else None
