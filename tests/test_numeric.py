"""Rounding and casting helpers against exact arithmetic."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from cohortlens.functions.numeric import ratio_half_up, round_half_even_exact, to_money, trim_unicode


def test_round_half_even_exact_matches_python_round(spark):
    rng = random.Random(11)
    values = [2.675, 1.005, 0.125, 0.375, -2.675, 0.0, -0.0, 1e-9, 123456.785, 0.7278, 172.585, 0.00005, 2.5, 3.5]
    values += [rng.uniform(-1000, 1000) for _ in range(3000)]
    values += [round(rng.uniform(0, 500), 3) for _ in range(3000)]
    values += [round(rng.uniform(0, 1), 5) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for places in (2, 4):
        got = df.select("x", round_half_even_exact("x", places).alias("r")).collect()
        bad = [(r["x"], r["r"], round(r["x"], places)) for r in got if r["r"] != round(r["x"], places)]
        assert bad == []


def _half_up(num: int, den: int, places: int) -> float:
    q = Fraction(num, den)
    scaled = q * 10**places
    whole = int(abs(scaled) + Fraction(1, 2))
    return float(Fraction(whole if q >= 0 else -whole, 10**places))


def test_ratio_half_up_is_exact_quotient_rounding(spark):
    rng = random.Random(5)
    pairs = [(115, 200), (1, 32), (3, 80), (-115, 200), (5, 1000), (12345, 7)]
    pairs += [(rng.randint(-10**9, 10**9), rng.randint(1, 10**6)) for _ in range(3000)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", ratio_half_up(F.col("n"), F.col("d"), 4).alias("r")).collect()
    assert [(r["n"], r["d"]) for r in got if r["r"] != _half_up(r["n"], r["d"], 4)] == []


def test_ratio_of_zero_denominator_is_null(spark):
    row = spark.createDataFrame([(1, 0)], "n long, d long").select(ratio_half_up("n", "d", 2).alias("r")).first()
    assert row["r"] is None


def test_money_rounds_shortest_text_half_up(spark):
    df = spark.createDataFrame([(1.005,), (0.004,), (-1.005,), (12.340000000000002,), (None,)], "x double")
    got = [r[0] for r in df.select(to_money("x")).collect()]
    assert got == [Decimal("1.01"), Decimal("0.00"), Decimal("-1.01"), Decimal("12.34"), None]


def test_trim_strips_unicode_space(spark):
    df = spark.createDataFrame([("  meta_ads\t",), ("\tdirect",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(trim_unicode("s")).collect()] == ["meta_ads", "direct", "", None]


def test_trim_strips_every_kind_of_space_at_the_edges_only(spark):
    spaces = [*"\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000\ufeff", *map(chr, range(0x2000, 0x200B))]
    texts = [f"{a}{b}x{a}y{b}{a}" for a, b in zip(spaces, reversed(spaces), strict=True)] + ["".join(spaces), "\u200bz\u200b"]
    kept = [f"x{a}y" for a in spaces] + ["", "\u200bz\u200b"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, s string").select("i", trim_unicode("s")).collect()
    assert [r[1] for r in sorted(rows)] == kept


def test_half_up_helper():
    assert _half_up(115, 200, 2) == float(Decimal("0.575").quantize(Decimal("0.01"), ROUND_HALF_UP))
