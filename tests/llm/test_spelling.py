"""Spelling variants against a comparison of every two words, for words made up here."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from cohortlens.llm import spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    at = next((i for i, c in enumerate(a) if c != b[i]), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])


def expected(words: list[str]) -> dict:
    n = {w: c for w, c in Counter(words).items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in best.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_equals_comparing_every_two_words(spark):
    draw = random.Random(11)
    words = []
    for _ in range(400):
        word = "".join(draw.choices("abé", k=draw.randint(3, 9)))
        words += [word] * draw.choice([1, 2, 3, 4, 7, 15, 40])
    table = spark.createDataFrame([(w, w) for w in words] + [(None, "x")] * 5, "word string, form string")
    got = spelling.spelling_variants(table).collect()
    want = expected(words)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == want
    assert len(got) == len(want) > 100
    assert any(r.root not in (r.word, r.form) for r in got)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_runs_of_letters(spark):
    text = "Don't SHOUT, Élan-vital2go ÀÉ ŁódŹ"
    rows = spark.createDataFrame([(text,), (None,), ("",)], "text string").select(spelling.letter_runs(F.col("text")).alias("runs")).collect()
    assert [r.runs for r in rows] == [["don", "t", "shout", "Élan", "vital", "go", "ÀÉ", "ód"], None, []]
