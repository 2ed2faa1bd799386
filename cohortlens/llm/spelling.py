"""Words that are spelling variants of more frequent ones.

Two words one edit apart share a half: the edit falls into one half of the
shorter word, so the other half stands in the longer word as well, moved by
one place at most. The shorter word therefore contributes its two halves, the
longer one all its grams of that length with their places, and a join finds
the pairs that are then compared.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import stored

# Letters of Latin-1.
LETTERS = "[A-Za-zÀ-ÿ]+"


def letter_runs(text: Column) -> Column:
    """The longest runs of letters of a text in their order, A-Z lower-cased; null for a null text."""
    return F.regexp_extract_all(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), F.lit(LETTERS), F.lit(0))


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of different values of ``word`` that are one inserted, deleted or replaced character apart.

    Each pair is listed once, the shorter word first, or the smaller of equally
    long ones. Words must have two characters or more.
    """
    size = F.length("word")
    half = F.floor(size / 2).cast("int")
    # Each half with the places at which the longer word may have it.
    moved = lambda at: F.transform(F.array(*(F.lit(i) for i in (-1, 0, 1))), lambda by: at + by)
    halves = words.select(F.col("word").alias("a"), size.alias("size"), half.alias("half")).select(
        "a",
        "size",
        F.inline(F.array(F.struct(F.left("a", "half").alias("gram"), moved(F.lit(0)).alias("places")), F.struct(F.right("a", "half").alias("gram"), moved(F.col("size") - F.col("half")).alias("places")))),
    )
    chunks = halves.select("a", "size", "gram", F.explode("places").alias("place")).filter("place >= 0")
    # The shorter word is as long as this one, or one character less.
    asked = words.select(F.col("word").alias("b"), F.explode(F.array(size - 1, size)).alias("size")).withColumn("half", F.floor(F.col("size") / 2).cast("int"))
    grams = asked.select("b", "size", "half", F.explode(F.sequence(F.lit(0), F.length("b") - F.col("half"))).alias("place"))
    grams = grams.select("b", "size", "place", F.substring("b", F.col("place") + 1, F.col("half")).alias("gram"))
    met = chunks.join(grams, ["size", "gram", "place"]).filter((F.col("size") < F.length("b")) | (F.col("a") < F.col("b")))
    return met.filter(F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct()


def spelling_variants(words: DataFrame, word_col: str = "word", least_length: int = 5, least_count: int = 3, ratio: float = 2) -> DataFrame:
    """Which words are variants of which: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has one row per occurrence. Words of ``least_length`` characters
    that occur ``least_count`` times (``n``) are compared; ``n_near`` of them
    are one edit away. ``form`` is the most frequent of these (of equals the
    first by code points), if it occurs ``ratio`` times as often, else null.
    ``root`` is where following the forms ends. Nulls and other columns are
    ignored; an empty table gives no rows.
    """
    counted = words.groupBy(F.col(word_col).alias("word")).agg(F.count("*").alias("n"))
    counted = stored(counted.filter((F.length("word") >= least_length) & (F.col("n") >= least_count)))
    pairs = near_pairs(counted)
    both = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))))
    near = both.join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    accepted = -F.col("best.less") >= F.col("n") * ratio
    found = stored(
        counted.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(accepted, F.col("best.near")).alias("form"), F.when(accepted, -F.col("best.less")).alias("form_n")
        )
    )
    # Each round doubles the way that is followed. Forms grow ``ratio``-fold along it, so few rounds are enough.
    roots = stored(found.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = ahead.drop("moved")
        if ahead.filter("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
