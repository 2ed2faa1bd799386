"""How likely texts are under an n-gram model of the corpus.

The model is an automaton. Its states are the last tokens read, as far as
training has seen them together. A token that followed a state in training has
an arc from it, with a log-probability; for any other token, a failure arc leads
to the state without the first of those tokens, at a cost. Texts are read once,
from left to right. No machine holds the whole model: documents lie in blocks,
every block asks for the counts of the n-grams it contains, and builds the part
of the automaton that its texts can reach.
Questions and answers travel as sorted, packed arrays, so their volume is that
of the distinct n-grams of the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import stored, utf8

# No word contains a line break, so one stands for the end of a text, and for its start.
END = b"\n"
BLOCK_BYTES = 2**23
BUCKET_TOKENS = 2**21
SPREAD = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)

BLOCK = pa.schema([("ids", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_())), ("tokens", pa.int64()), ("size", pa.int64()), ("text", pa.binary())])
QUESTION = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("n", pa.int64()), ("grams", pa.binary()), ("counts", pa.binary())])
ANSWER = pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("n", pa.int64()), ("totals", pa.binary()), ("words", pa.int64()), ("tokens", pa.int64())])
SCORE = pa.schema(
    [("id", pa.int64()), ("learned", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]
)


def _pack(values: np.ndarray) -> bytes:
    """Numbers by significance of their bytes, compressed: the high bytes of small numbers are all zero."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    raw = pa.decompress(packed, 8 * n, codec="zstd", asbytes=True) if n else b""
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, learn, texts, tokens, size = [], [], [], 0, 0

    def block() -> pa.RecordBatch:
        text = b" ".join(texts)
        row = {"ids": ids, "learn": learn, "tokens": tokens, "size": len(text), "text": pa.compress(text, codec="zstd", asbytes=True)}
        return pa.RecordBatch.from_pylist([row], schema=BLOCK)

    for batch in batches:
        for doc, use, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), utf8(batch[2]), strict=True):
            words = [*text.lower().split(), END]
            ids.append(doc)
            learn.append(bool(use))
            texts.append(b" ".join(words))
            tokens, size = tokens + len(words), size + len(texts[-1])
            if size >= BLOCK_BYTES:
                yield block()
                ids, learn, texts, tokens, size = [], [], [], 0, 0
    if ids:
        yield block()


def ngrams(text: bytes, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where texts start among the tokens of a block, and for each length the hash of the n-gram that ends at each token.

    Words have even hashes, longer n-grams odd ones. Where a text is too young for a length, the hash is 1.
    """
    words = np.fromiter(map(xxhash.xxh64_intdigest, text.split(b" ")), np.uint64) & ~np.uint64(1)
    end = np.uint64(xxhash.xxh64_intdigest(END) & ~1)
    starts = np.r_[0, np.flatnonzero(words == end)[:-1] + 1]
    age = np.arange(words.size) - np.repeat(starts, np.diff(np.r_[starts, words.size]))
    grams = [words]
    for length in range(2, order + 1):
        mixed = (np.r_[end, grams[-1][:-1]] * SPREAD ^ words) * MIX
        grams.append(np.where(age >= length - 2, (mixed ^ mixed >> np.uint64(32)) * SPREAD | np.uint64(1), np.uint64(1)))
    return starts, grams


def _questions(order: int, buckets: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([i * 2**64 // buckets for i in range(1, buckets)], np.uint64)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                starts, grams = ngrams(pa.decompress(row["text"], row["size"], codec="zstd", asbytes=True), order)
                used = np.repeat(np.array(row["learn"], np.float64), np.diff(np.r_[starts, grams[0].size]))
                asked, place = np.unique(np.concatenate(grams), return_inverse=True)
                counts = np.bincount(place, np.tile(used, order)).astype(np.uint64)
                cuts = [0, *np.searchsorted(asked, edges).tolist(), asked.size]
                for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if a < b:
                        steps = np.diff(asked[a:b], prepend=np.uint64(0))
                        found = [bucket, row["block"], b - a, _pack(steps), _pack(counts[a:b])]
                        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in found], schema=QUESTION)

    return ask


def _answers(questions: pa.Table) -> pa.Table:
    """Counts over the whole corpus for each block that asks, in the order of its question."""
    rows = questions.to_pylist()
    asked = np.concatenate([np.cumsum(_unpack(r["grams"], r["n"]), dtype=np.uint64) for r in rows])
    grams, place = np.unique(asked, return_inverse=True)
    totals = np.bincount(place, np.concatenate([_unpack(r["counts"], r["n"]) for r in rows]).astype(np.float64)).astype(np.uint64)
    known = totals[(grams & np.uint64(1)) == 0]
    ends = np.cumsum([r["n"] for r in rows])
    answers = [
        {"block": r["block"], "bucket": r["bucket"], "n": r["n"], "totals": _pack(totals[place[end - r["n"] : end]]), "words": 0, "tokens": 0}
        for r, end in zip(rows, ends.tolist(), strict=True)
    ]
    answers[0] |= {"words": int((known > 0).sum()), "tokens": int(known.sum())}
    return pa.Table.from_pylist(answers, schema=ANSWER)


class Automaton:
    """The part of the model that the texts of a block can reach.

    An n-gram is known by its place in the sorted hashes ``asked``; ``totals``
    says how often it occurred in training. The same place stands for the state
    after reading it and for the arc that reads its last token. The state
    without any token, ``root``, has an arc for every word.
    """

    def __init__(self, grams: list[np.ndarray], asked: np.ndarray, totals: np.ndarray, strength: float, words: int, tokens: int):
        places = [np.searchsorted(asked, g) for g in grams]
        self.tokens, self.end, self.root = places[0], int(places[0][-1]), asked.size
        known = np.unique(places[0])
        worth = np.zeros(asked.size)
        worth[known] = np.log10((totals[known] + 1) / (tokens + words + 1))
        target = np.full(asked.size, self.root)
        if len(grams) > 1:
            target[known] = np.where(totals[known] > 0, known, self.root)
        failure = np.full(asked.size, self.root)
        self.arcs = dict(zip(memoryview(self.root * self.root + known), memoryview(known)))
        for length in range(2, len(grams) + 1):
            arc, at = np.unique(places[length - 1], return_index=True)
            seen = (totals[arc] > 0) & (asked[arc] != 1)
            arc, at = arc[seen], at[seen]
            state = np.where(at > 0, places[length - 2][at - 1], self.end)
            shorter = places[length - 2][at]
            worth[arc] = np.log10((totals[arc] + strength * 10 ** worth[shorter]) / (totals[state] + strength))
            target[arc] = np.where(places[0][at] == self.end, self.end, arc if length < len(grams) else shorter)
            failure[arc] = shorter
            self.arcs.update(zip(memoryview(state * self.root + places[0][at]), memoryview(arc)))
        # Every text starts in the state after an end.
        target[self.end] = self.end if len(grams) > 1 else self.root
        self.worth, self.target, self.failure = memoryview(worth), memoryview(target), memoryview(failure)
        self.cost = memoryview(np.log10(strength / (totals + strength)))

    def read(self) -> list[float]:
        """The log10 probability of each text of the block, in one pass over its tokens."""
        arcs, worth, target, failure, cost, end, width = self.arcs, self.worth, self.target, self.failure, self.cost, self.end, self.root
        scores, score, state = [], 0.0, target[end]
        for token in memoryview(self.tokens):
            while (arc := arcs.get(state * width + token)) is None:
                score += cost[state]
                state = failure[state]
            score += worth[arc]
            state = target[arc]
            if token == end:
                scores.append(score)
                score = 0.0
        return scores


def _read(order: int, strength: float, words: int, tokens: int):
    def read(answers: pa.Table, blocks: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        starts, grams = ngrams(pa.decompress(row["text"], row["size"], codec="zstd", asbytes=True), order)
        asked = np.unique(np.concatenate(grams))
        totals = np.concatenate([_unpack(r["totals"], r["n"]) for r in sorted(answers.to_pylist(), key=lambda r: r["bucket"])]).astype(np.float64)
        model = Automaton(grams, asked, totals, strength, words, tokens)
        seen = totals[model.tokens]
        add = lambda x: np.add.reduceat(x, starts)
        base = add(np.log10((seen + 1) / (tokens + words + 1)))
        columns = (row["ids"], row["learn"], np.diff(np.r_[starts, seen.size]), add((seen > 0).astype(np.int64)), base, model.read())
        return pa.Table.from_arrays([pa.array(x, f.type) for x, f in zip(columns, SCORE, strict=True)], schema=SCORE)

    return read


def text_scores(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", order: int = 2, strength: float = 30.0) -> DataFrame:
    """The log10 probability of each text under a model of the texts for which ``learn`` holds.

    Tokens are words, lower-cased from A to Z, and one end per text. Words have
    add-one probabilities, with one place for all unknown words. Longer n-grams
    up to ``order`` are mixed in, each state counting ``strength`` times for the
    shorter one (Dirichlet smoothing), so probabilities sum to one.

    Returns the id, ``learned``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (words alone) and ``score``. A
    null or empty text is an end alone. Repeated rows are read one by one; a
    null ``learn`` counts as false; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).alias("text"))
    blocks = rows.mapInArrow(_blocks, "ids array<long>, learn array<boolean>, tokens long, size long, text binary")
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()))
    buckets = (blocks.agg(F.sum("tokens")).first()[0] or 0) // BUCKET_TOKENS + 1
    questions = blocks.mapInArrow(_questions(order, buckets), "bucket long, block long, n long, grams binary, counts binary")
    answers = stored(questions.groupBy("bucket").applyInArrow(_answers, "block long, bucket long, n long, totals binary, words long, tokens long"))
    words, tokens = answers.agg(F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    scores = answers.groupBy("block").cogroup(blocks.groupBy("block")).applyInArrow(
        _read(order, strength, words, tokens), "id long, learned boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scores.select(F.col("id").alias(id_col), "learned", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
