"""A uniform shuffle of a table into shards of exact size.

The rows of each partition are permuted where they are. How many of them go
to each shard is drawn from the distribution that a uniform shuffle of all
rows would give (multivariate hypergeometric), each shard then receives
exactly its rows, and permutes them once more.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.joins import broadcast_if_small
from cohortlens.llm.tables import stored


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken from ``good + bad`` are good.

    Inverts the distribution outwards from its mode, which takes a few
    standard deviations of steps at any size.
    """
    low, high = max(0, draws - bad), min(good, draws)
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    up = down = math.exp(choose(good, mode) + choose(bad, draws - mode) - choose(good + bad, draws))
    left, above, below = rng.random() - up, mode, mode
    while left > 0 and (above < high or below > low):
        if above < high:
            up *= (good - above) * (draws - above) / ((above + 1) * (bad - draws + above + 1))
            above += 1
            left -= up
            if left <= 0:
                return above
        if below > low:
            down *= below * (bad - draws + below) / ((good - below + 1) * (draws - below + 1))
            below -= 1
            left -= down
            if left <= 0:
                return below
    return mode


def communication_matrix(rows: list[int], shards: list[int], rng: random.Random) -> list[list[int]]:
    """Rows that each partition sends to each shard; sums are exactly ``rows`` and ``shards``."""
    room, matrix = list(shards), []
    for left in rows:
        sent, rest = [], sum(room)
        for shard, free in enumerate(room):
            rest -= free
            sent.append(hypergeometric(rng, free, rest, left))
            left -= sent[-1]
            room[shard] -= sent[-1]
        matrix.append(sent)
    return matrix


def uniform_shards(rows: DataFrame, shards: int, seed: int = 0, rows_per_task: int = 200_000) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot``, the row's place in its shard from 0.

    All ways to deal the rows are equally likely; shard sizes differ by one at
    most. Nulls, repeated rows and any columns are dealt like others; columns
    already named ``shard`` or ``slot`` are replaced. An empty table stays empty.
    The driver holds one number per partition and shard. Large shards are
    ordered by several tasks, of about ``rows_per_task`` rows each.
    """
    # Rows are drawn by their places, not by what they hold, so equal rows part like any others.
    packed = rows.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id"))
    mixed = packed.sortWithinPartitions(F.xxhash64(F.lit(seed), "id"), "id").select("row", "id", F.monotonically_increasing_id().alias("at"))
    # The second order is stored too, so that counting rows does not read them.
    again = F.xxhash64(F.lit(seed + 1), "id").alias("order")
    local = stored(mixed.select("row", "id", again, F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND(2**33 - 1).alias("nth")))
    sizes = sorted((r.part, r.n) for r in local.groupBy("part").agg(F.count("*").alias("n")).collect())
    total = sum(n for _, n in sizes)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    sent = communication_matrix([n for _, n in sizes], room, random.Random(seed))
    cuts = [{"part": part, "cuts": [sum(row[: s + 1]) for s in range(shards)]} for (part, _), row in zip(sizes, sent, strict=True)]
    plan = rows.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(cuts)), "array<struct<part: bigint, cuts: array<bigint>>>")))

    tasks = max(1, -(-total // (shards * rows_per_task)))
    # One row per partition of the input.
    dealt = local.join(broadcast_if_small(stored(plan)), "part").select(
        "row", "id", F.size(F.filter("cuts", lambda cut: cut <= F.col("nth"))).alias("shard"), "order", F.pmod("order", F.lit(tasks)).alias("task")
    )
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "task").agg(F.count("*").alias("n")).select("shard", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "task").orderBy("order", "id"))
    placed = dealt.join(offsets, ["shard", "task"]).withColumn("slot", F.col("offset") + place - 1)
    return placed.select(*(F.col("row")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")), "shard", "slot")
