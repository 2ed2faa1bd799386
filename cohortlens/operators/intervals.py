"""Confidence intervals of measured lifetime values, by drawing the customers again.

In a new draw of a channel's customers, each of them comes up about a
Poisson(1) number of times. A draw only needs a few weighted sums over customers,
which every task adds up for all draws at once; no draw is ever written out.
How often a customer comes up in a draw depends on its id alone, so a task that
runs again adds up the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .projection import ANNUAL_WACC, HORIZON
from .weibull import MIN_DURATION

CHANNEL = "acquisition_channel_id"
DRAWS = 1000
ROWS_AT_ONCE = 2000
# The sums over t^shape are taken at this many shapes around the fitted one, and interpolated between them.
SHAPES = 12

# What is summed for each draw: customers, lost customers, the log durations of these,
# and number and total of first and of repeat margins. The sums over t^shape follow.
SUMMED = ("_n", "_lost", "_log", "_first_n", "_first", "_repeat_n", "_repeat")


def _customer_terms(survival: DataFrame, lives: DataFrame) -> DataFrame:
    first = F.col("first_order_margin").cast("double")
    repeat = F.col("lifetime_margin_total").cast("double") - F.coalesce(first, F.lit(0.0))
    counted = first.isNotNull().cast("double")
    t = F.greatest(F.col("observed_duration_t").cast("double"), F.lit(MIN_DURATION))
    lost = F.col("event_churned_e").cast("double")
    rows = survival.select("customer_id", CHANNEL, "observed_duration_t", "event_churned_e").join(
        lives.select("customer_id", "first_order_margin", "lifetime_margin_total", "orders_with_margin"), "customer_id"
    )
    terms = (F.lit(1.0), lost, lost * F.log(t), counted, F.coalesce(first, F.lit(0.0)), F.col("orders_with_margin") - counted, F.coalesce(repeat, F.lit(0.0)))
    return rows.select(CHANNEL, F.xxhash64("customer_id").alias("_id"), t.alias("_t"), *(c.cast("double").alias(n) for c, n in zip(terms, SUMMED, strict=True)))


def times_drawn(ids: np.ndarray, draws: int) -> np.ndarray:
    """How often each customer (a row) comes up in each draw (a column): Poisson(1) numbers set by the id's hash."""
    seeds = np.random.default_rng(7).integers(0, 2**64, draws, np.uint64)
    x = ids.astype(np.int64).view(np.uint64)[:, None] ^ seeds
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ x >> np.uint64(30)) * np.uint64(factor)
    below = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(18)])
    return np.searchsorted(below, (x >> np.uint64(11)) * 2.0**-53, side="right").astype(np.float64)


def _sums(shapes: np.ndarray, draws: int):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                channels = np.array(rows[0].to_pylist(), object)
                t = rows[2].to_numpy()
                terms = np.column_stack([*(rows[i].to_numpy() for i in range(3, rows.num_columns)), t[:, None] ** shapes])
                drawn = times_drawn(rows[1].to_numpy(), draws)
                for channel in set(channels):
                    here = channels == channel
                    totals[channel] = totals.get(channel, 0.0) + drawn[here].T @ terms[here]
        for channel, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([channel] * draws), pa.array(range(draws), pa.int32()), *(pa.array(c) for c in total.T)],
                names=[CHANNEL, "draw", *(f"s{i}" for i in range(total.shape[1]))],
            )

    return add_up


def discounted_value(shape, rate, first, repeat, horizon: int = HORIZON, annual_wacc: float = ANNUAL_WACC):
    """Discounted value of a customer: the first margin now, a repeat margin each month while they stay."""
    stays = sum(np.exp(-((rate * t) ** shape)) / (1 + annual_wacc) ** (t / 12) for t in range(1, horizon + 1))
    return first + repeat * stays


def _shapes_of_draws(shapes: np.ndarray, lost: np.ndarray, logs: np.ndarray, powers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shape of largest likelihood in each draw, and the log sums over t^shape there.

    ``lost`` and ``logs`` are per channel and draw, ``powers`` also per shape. The
    slope of the likelihood falls with the shape, so halving finds its zero; a
    draw without one between the outer shapes gets NaN.
    """
    middle, half = (shapes[0] + shapes[-1]) / 2, (shapes[-1] - shapes[0]) / 2
    place = (shapes - middle) / half
    channels, draws, _ = powers.shape
    curve = np.polynomial.chebyshev.chebfit(place, np.log(powers).reshape(-1, shapes.size).T, shapes.size - 1)
    slope = np.polynomial.chebyshev.chebder(curve) / half
    at = lambda c, x: np.polynomial.chebyshev.chebval(np.tile(x, channels), c, tensor=False).reshape(channels, draws)
    rises = lambda x: lost.sum(0) / (middle + half * x) + logs.sum(0) - (lost * at(slope, x)).sum(0) > 0
    low, high = np.full(draws, -1.0), np.full(draws, 1.0)
    found = rises(low) & ~rises(high)
    for _ in range(50):
        x = (low + high) / 2
        up = rises(x)
        low, high = np.where(up, x, low), np.where(up, high, x)
    return np.where(found, middle + half * low, np.nan), at(curve, low)


def ltv_confidence_intervals(survival: DataFrame, lives: DataFrame, fit: DataFrame, economics: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Discounted 24-month value per channel, its ratio to acquisition cost, and 95% intervals of both.

    ``survival`` holds the customers that ``fit`` (of ``fit_weibull``) was made
    from, ``lives`` their margins, and ``economics`` is that of
    ``segment_economics``. For every draw the curve and the mean margins are made
    anew. Draws without a fit, such as those in which a channel loses nobody, are
    left out. With 1,000 draws a bound is off by about 2% of the interval's width.
    """
    fitted = {r[CHANNEL]: r for r in fit.collect()}
    measured = {r[CHANNEL]: r for r in economics.join(F.broadcast(fit.select(CHANNEL)), CHANNEL).collect()}
    names = sorted(fitted)
    shape = fitted[names[0]].shape
    # Ten standard errors to each side, the error being about 0.78 / sqrt(lost customers) of the shape.
    reach = 10 * 0.78 / math.sqrt(sum(r.events for r in fitted.values()))
    low, high = shape * max(1 - reach, 0.25), shape * (1 + reach)
    shapes = (low + high) / 2 - (high - low) / 2 * np.cos(np.linspace(0, np.pi, SHAPES))
    columns = [f"s{i}" for i in range(len(SUMMED) + SHAPES)]
    schema = f"{CHANNEL} string, draw int, " + ", ".join(f"{c} double" for c in columns)
    sums = _customer_terms(survival, lives).mapInArrow(_sums(shapes, draws), schema)
    found = sums.groupBy(CHANNEL, "draw").agg(*(F.sum(c).alias(c) for c in columns)).toPandas().sort_values([CHANNEL, "draw"])
    totals = found[columns].to_numpy().reshape(len(names), draws, len(columns))

    with np.errstate(all="ignore"):
        n, lost, logs, first_n, first, repeat_n, repeat = np.moveaxis(totals[:, :, : len(SUMMED)], 2, 0)
        size = np.array([[fitted[c].customers] for c in names]) / n
        usable = (lost > 0).all(0)
        powers = np.where(usable[None, :, None], totals[:, :, len(SUMMED) :], 1.0)
        drawn, log_powers = _shapes_of_draws(shapes, lost * size, logs * size, powers)
        drawn = np.where(usable, drawn, np.nan)
        rate = np.exp((np.log(lost) - log_powers) / drawn)
        values = discounted_value(drawn, rate, first / first_n, np.where(repeat_n > 0, repeat / repeat_n, 0.0))

    rows = []
    for channel, value in zip(names, values, strict=True):
        r, e = fitted[channel], measured[channel]
        cac = e.cac or 0.0
        kept = value[np.isfinite(value)]
        bounds = [float(b) for b in np.quantile(kept, (0.025, 0.975))] if kept.size else [None, None]
        ltv = [None if e.m0 is None else float(discounted_value(r.shape, r.rate, e.m0, e.aov_margin)), *bounds]
        rows.append((channel, cac, *ltv, *(v / cac if cac > 0 and v is not None else None for v in ltv)))
    names = ("cac", "dcf_ltv_24", "ltv_lower", "ltv_upper", "ltv_to_cac", "ltv_to_cac_lower", "ltv_to_cac_upper")
    return survival.sparkSession.createDataFrame(rows, f"{CHANNEL} string, " + ", ".join(f"{c} double" for c in names))
