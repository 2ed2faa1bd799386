"""The language of a text from its bytes.

A small convolutional network reads fixed-length windows of UTF-8 bytes:
filters over two to four neighbouring bytes, the strongest response of each
over the window, and a softmax over the languages. A text's windows cover all
of it, and their probabilities are averaged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import utf8
from cohortlens.llm.training import Adam, labelled_sample

LENGTH = 128
WIDTHS = (2, 3, 4)
BYTE_SIZE = 6
FILTERS = 12
BATCH = 256
UNKNOWN = "und"


def windows(text: bytes) -> np.ndarray:
    """The whole text in rows of ``LENGTH`` bytes; spaces fill up the last one."""
    return np.frombuffer(text + b" " * (-len(text) % LENGTH), np.uint8).reshape(-1, LENGTH)


@dataclass
class LanguageModel:
    languages: list[str]
    layers: list[np.ndarray]

    def tables(self) -> list[np.ndarray]:
        """What a byte adds to every filter, by its place in the filter's view."""
        codes, *filters = self.layers[: 1 + len(WIDTHS)]
        parts = [codes @ f.reshape(-1, BYTE_SIZE, FILTERS) for f in filters]
        return [np.concatenate([p[i] for p in parts if i < len(p)], axis=1).astype(np.float32) for i in range(max(WIDTHS))]

    def probabilities(self, rows: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
        """For each window, the probability of each language."""
        reach = LENGTH - max(WIDTHS) + 1
        seen = np.take(tables[0], rows[:, :reach], axis=0)
        for i, table in enumerate(tables[1:], 1):
            seen[:, :, -table.shape[1] :] += np.take(table, rows[:, i : i + reach], axis=0)
        bias, out, last = self.layers[1 + len(WIDTHS) :]
        z = np.maximum(seen.max(axis=1) + bias, 0) @ out + last
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def fit(sample: list[tuple[bytes, str]], per_text: int = 4, epochs: int = 8, seed: int = 0) -> LanguageModel:
    """Train on ``per_text`` windows of each text, taken evenly from all of it."""
    rng = np.random.default_rng(seed)
    languages = sorted({label for _, label in sample})
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    layers = [rng.normal(0, 1, (256, BYTE_SIZE)).astype(np.float32), *(draw(w * BYTE_SIZE, FILTERS) for w in WIDTHS)]
    layers += [np.zeros(FILTERS * len(WIDTHS), np.float32), draw(FILTERS * len(WIDTHS), len(languages)), np.zeros(len(languages), np.float32)]
    model = LanguageModel(languages, layers)
    taken = [(w[np.linspace(0, len(w) - 1, min(per_text, len(w))).astype(int)], languages.index(label)) for w, label in ((windows(t), label) for t, label in sample) if len(w)]
    if not taken:
        return model
    x, y = np.concatenate([w for w, _ in taken]), np.concatenate([np.full(len(w), k) for w, k in taken])
    steps, reach = Adam(layers, 0.004), LENGTH - max(WIDTHS) + 1
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            codes, *filters, bias, out, last = layers
            rows, at = x[part], np.arange(part.size)
            best, views = [], []
            for width, f in zip(WIDTHS, filters, strict=True):
                view = sliding_window_view(rows, width, axis=1)[:, :reach]
                response = codes[view].reshape(part.size, reach, -1) @ f
                top = response.argmax(axis=1)
                best.append(np.take_along_axis(response, top[:, None], axis=1)[:, 0])
                views.append(view[at[:, None], top])
            pooled = np.concatenate(best, axis=1) + bias
            active = np.maximum(pooled, 0)
            z = active @ out + last
            z = np.exp(z - z.max(axis=1, keepdims=True))
            wrong = z / z.sum(axis=1, keepdims=True)
            wrong[at, y[part]] -= 1
            wrong /= part.size
            back = (wrong @ out.T) * (pooled > 0)
            grads, by_code = [], np.zeros_like(codes)
            for k, (f, view) in enumerate(zip(filters, views, strict=True)):
                g = back[:, k * FILTERS : (k + 1) * FILTERS]
                seen = codes[view].reshape(part.size, FILTERS, -1)
                grads.append(np.einsum("bfd,bf->df", seen, g))
                np.add.at(by_code, view, (g[:, :, None] * f.T).reshape(*view.shape, BYTE_SIZE))
            steps.step([by_code, *grads, back.sum(0), active.T @ wrong, wrong.sum(0)])
    return model


def train(docs: DataFrame, allowed: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", rows: int = 4000, text_bytes: int = 30_000) -> LanguageModel:
    """Fit on at most ``rows`` labelled documents of at most ``text_bytes``, among those ``allowed``."""
    return fit(labelled_sample(docs, id_col, text_col, label_col, allowed, rows, text_bytes))


def language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and its probability ``score`` for each text.

    A text that is null or has no letter gets ``und`` and score 0; so does any
    text if the model has learned no language.
    """
    shared = spark.sparkContext.broadcast((model, model.tables()))

    def of(text: bytes) -> dict:
        model, tables = shared.value
        if not model.languages or not any(map(str.isalpha, text.decode())):
            return {"lang": UNKNOWN, "score": 0.0}
        rows = windows(text)
        total = sum(model.probabilities(rows[i : i + BATCH], tables).sum(axis=0) for i in range(0, len(rows), BATCH)) / len(rows)
        return {"lang": model.languages[total.argmax()], "score": min(1.0, float(total.max()))}

    @F.arrow_udf("lang string, score double")
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array([of(t) for t in utf8(texts)], pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return judge(text)
