"""Bounded samples of labelled texts and the optimizer that the small text models share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import stored


def drawn_texts(
    docs: DataFrame, id_col: str, text_col: str, label: str, allowed: Column, rows: int, text_bytes: int, labels: DataFrame | None = None
) -> DataFrame:
    """``text``, ``label`` and ``id`` of the documents with the ``rows`` smallest hashes of their ids.

    ``labels`` has one row per id, where the label is no column of ``docs``.
    Texts meet their labels only once they are drawn, so no others are shuffled.
    """
    able = docs.filter(allowed & (F.octet_length(text_col) <= text_bytes))

    def labelled(found: DataFrame) -> DataFrame:
        return (found if labels is None else found.join(labels.select(id_col, label), id_col)).filter(F.col(label).isNotNull())

    ids = labelled(able).select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("at"))
    drawn = stored(ids.orderBy("at", "id").limit(rows)).select(F.col("id").alias("_drawn")).distinct()
    texts = able.join(F.broadcast(drawn), F.col(id_col) == F.col("_drawn"), "left_semi")
    return labelled(texts).select(F.encode(text_col, "utf-8").alias("text"), F.col(label).alias("label"), F.col(id_col).alias("id"))


def labelled_sample(
    docs: DataFrame, id_col: str, text_col: str, label: str, allowed: Column, rows: int, text_bytes: int, labels: DataFrame | None = None
) -> list[tuple[bytes, object]]:
    """Texts and labels of at most ``rows`` documents, drawn by a hash of their ids.

    Only texts of ``text_bytes`` or less are drawn, which bounds what reaches
    the driver to ``rows * text_bytes``. Documents without a text or label are
    never drawn.
    """
    # Documents that share an id are drawn together, which may be too many.
    chosen = drawn_texts(docs, id_col, text_col, label, allowed, rows, text_bytes, labels).orderBy("id", "text").limit(rows)
    return [(bytes(r.text), r.label) for r in chosen.collect()]


class Adam:
    """Adam steps over a list of arrays, changed in place."""

    def __init__(self, params: list[np.ndarray], rate: float) -> None:
        self.params, self.rate, self.steps = params, rate, 0
        self.mean = [np.zeros_like(p) for p in params]
        self.square = [np.zeros_like(p) for p in params]

    def step(self, grads: list[np.ndarray]) -> None:
        self.steps += 1
        for p, g, m, s in zip(self.params, grads, self.mean, self.square, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= self.rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(s / (1 - 0.999**self.steps)) + 1e-8)
