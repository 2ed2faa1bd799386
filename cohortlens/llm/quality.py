"""A quality score for documents from the words they use.

Words get vectors by random indexing: each has a fixed sparse random vector,
and a word's meaning is the sum of those of the words around it. A document is
the mean of its words' vectors, which a small two-layer network turns into a
probability. Vectors are added up over all documents, marked or not; only the
network is fitted to a sample. Words are runs of letters, digits or signs, hashed into a table
of fixed size, so the model stays small however many words a corpus has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import utf8
from cohortlens.llm.training import Adam, labelled_sample

SLOTS = 2**16
SIZE = 48
WINDOW = 2

# The kind of each byte: 0 space, 1 letter or part of a non-ASCII character, 2 digit, 3 other sign.
KIND = np.full(256, 3, np.uint8)
KIND[[9, 10, 11, 12, 13, 32]] = 0
KIND[48:58] = 2
KIND[65:91] = KIND[97:123] = KIND[128:] = 1
POWER = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
PIECE = 2**20


def word_slots(text: bytes) -> np.ndarray:
    """The table slot of each word of a text, in order. A word of more than ``PIECE`` bytes is read as several."""
    found, at = [], 0
    while at < len(text):
        codes = np.frombuffer(text[at : at + PIECE].lower(), np.uint8)
        kind = KIND[codes]
        starts = np.flatnonzero(np.r_[True, kind[1:] != kind[:-1]])
        if at + codes.size < len(text) and starts.size > 1:
            # The last word may go on, so the next piece begins with it.
            codes, kind, starts = codes[: starts[-1]], kind[: starts[-1]], starts[:-1]
        at += codes.size
        place = np.arange(codes.size) - np.repeat(starts, np.diff(np.r_[starts, codes.size]))
        hashes = np.add.reduceat((codes + np.uint64(1)) * POWER[place % POWER.size], starts)
        found.append((hashes >> np.uint64(40))[kind[starts] > 0] % SLOTS)
    return np.concatenate(found).astype(np.int64) if found else np.empty(0, np.int64)


def index_vectors(slots: int = SLOTS, size: int = SIZE, seed: int = 0) -> np.ndarray:
    """A fixed random vector for each slot, with a few entries of +1 or -1."""
    rng = np.random.default_rng(seed)
    return rng.choice([-1, 0, 1], (slots, size), p=[0.1, 0.8, 0.1]).astype(np.float32)


def add_contexts(words: np.ndarray, index: np.ndarray, sums: np.ndarray, step: int = 2**17) -> None:
    """Add to each word's row of ``sums`` the vectors of the words within ``WINDOW`` places of it.

    -1 stands for no word and reads the last row of ``index``, which is zero.
    """
    padded = np.pad(words, WINDOW, constant_values=-1)
    for at in range(0, words.size, step):
        here = padded[at : at + step + 2 * WINDOW]
        own, vectors = here[WINDOW:-WINDOW], index[here]
        real = np.flatnonzero(own >= 0)
        if real.size:
            near = sum(vectors[k : k + own.size] for k in range(2 * WINDOW + 1) if k != WINDOW)
            order = real[np.argsort(own[real].astype(np.uint16), kind="stable")]
            slots, starts = np.unique(own[order], return_index=True)
            sums[slots] += np.add.reduceat(near[order].astype(np.int32), starts, axis=0, dtype=np.int32)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index, sums = np.pad(index_vectors().astype(np.int8), ((0, 1), (0, 0))), np.zeros((SLOTS, SIZE), np.int64)
    waiting, held = [], 0
    apart = np.full(WINDOW, -1)
    for batch in batches:
        for text in utf8(batch[0]):
            waiting += [word_slots(text), apart]
            held += waiting[-2].size
            if held >= PIECE:
                add_contexts(np.concatenate(waiting), index, sums)
                waiting, held = [], 0
    if waiting:
        add_contexts(np.concatenate(waiting), index, sums)
    used = np.flatnonzero(sums.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(sums[used, dim]) for dim in range(SIZE))], ["slot", *(f"d{dim}" for dim in range(SIZE))])


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Each slot's own vector plus the mean direction of the words near it, over all texts of ``docs``.

    Each task adds up whole numbers in a table of fixed size, and Spark adds up
    the tables by slot, so the result does not depend on how rows are dealt.
    """
    dims = [f"d{dim}" for dim in range(SIZE)]
    parts = docs.select(text_col).mapInArrow(_contexts, ", ".join(f"{name} long" for name in ["slot", *dims]))
    found = parts.groupBy("slot").agg(*(F.sum(d).alias(d) for d in dims)).toArrow()
    index = index_vectors()
    context = np.zeros((SLOTS, SIZE))
    context[found["slot"].to_numpy()] = np.column_stack([found[d].to_numpy() for d in dims])
    length = lambda v: np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-6)
    return (index / length(index) + context / length(context)).astype(np.float32)


def pooled(words: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector, its length, which grows as words repeat, and the number of words."""
    total = np.zeros(SIZE, np.float64)
    for at in range(0, words.size, PIECE):
        total += vectors[words[at : at + PIECE]].sum(axis=0)
    mean = total / max(1, words.size)
    return np.r_[mean, np.linalg.norm(mean), np.log1p(words.size)].astype(np.float32)


@dataclass
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden, bias, out, last = self.layers
        return np.maximum((features - self.centre) / self.scale @ hidden + bias, 0) @ out + last

    def score(self, text: bytes) -> float:
        """The probability of label 1."""
        return float(1 / (1 + np.exp(-np.clip(self.logits(pooled(word_slots(text), self.vectors)[None])[0] / self.temperature, -30, 30))))


def fit(sample: list[tuple[bytes, int]], vectors: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 0) -> QualityModel:
    """Train on four fifths of ``sample``; the rest sets the temperature of the probabilities."""
    rng = np.random.default_rng(seed)
    x = np.array([pooled(word_slots(t), vectors) for t, _ in sample], np.float32).reshape(-1, SIZE + 2)
    y = np.array([label for _, label in sample], np.float32)
    centre, scale = (x.mean(0), x.std(0) + 1e-4) if len(x) else (np.zeros(SIZE + 2), np.ones(SIZE + 2))
    layers = [rng.normal(0, SIZE**-0.5, (SIZE + 2, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    model = QualityModel(vectors, centre, scale, layers)
    order = rng.permutation(len(x))
    train, held = order[len(x) // 5 :], order[: len(x) // 5]
    steps, x_scaled = Adam(layers, 0.003), (x - centre) / scale
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(train), max(1, len(train) // 64)):
            if not part.size:
                continue
            a = np.maximum(x_scaled[part] @ layers[0] + layers[1], 0)
            wrong = (1 / (1 + np.exp(-np.clip(a @ layers[2] + layers[3], -30, 30))) - y[part]) / part.size
            back = np.outer(wrong, layers[2]) * (a > 0)
            steps.step([x_scaled[part].T @ back + 1e-4 * layers[0], back.sum(0), a.T @ wrong, wrong.sum(keepdims=True)])
    if held.size:
        z, t = model.logits(x[held]), np.geomspace(0.25, 8, 60)
        loss = np.logaddexp(0, np.where(y[held] > 0, -z, z) / t[:, None]).mean(axis=1)
        model.temperature = float(t[loss.argmin()])
    return model


def train(docs: DataFrame, labels: DataFrame, allowed: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows: int = 6000, text_bytes: int = 30_000) -> QualityModel:
    """A model whose word vectors come from all ``docs``.

    Its network is fitted to at most ``rows`` labelled documents of at most
    ``text_bytes``, among those ``allowed``. A document with different labels
    counts as bad.
    """
    marks = labels.groupBy(id_col).agg(F.min(F.col(label_col).cast("int")).alias("mark"))
    sample = labelled_sample(docs, id_col, text_col, "mark", allowed, rows, text_bytes, marks)
    return fit(sample, word_vectors(docs, text_col))


def quality_score(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """The probability (0 to 1) that a text is of good quality; a null text is scored as an empty one.

    The model is broadcast: a table of fixed size and a few small arrays.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t) for t in utf8(texts)], pa.float64())

    return score(text)
