"""Small tables joined behind a size check.

A dimension is broadcast only after counting that it holds at most
``max_rows`` rows; a larger table is returned unchanged, so the join falls
back to a shuffled join chosen by the optimizer. A parameter grid (scenario
rows, spend multipliers) is packed into blocks that rows join by number. A large
table whose key may be very frequent in the rows that look it up is joined in
parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def with_parameter_rows(df: DataFrame, params: DataFrame, block_rows: int = 1000) -> DataFrame:
    """Every row of ``df`` once per row of the parameter table ``params``.

    Parameter rows are packed into blocks of about ``block_rows``. Each row of
    ``df`` joins every block by its number and then unpacks it, so the parameters
    may be of any number and work is dealt by block. No parameters give no rows.
    """
    blocks = max(1, -(-params.count() // block_rows))
    number = F.pmod(F.xxhash64(*params.columns), F.lit(blocks)).cast("int")
    packed = params.groupBy(number.alias("_block")).agg(F.collect_list(F.struct(*params.columns)).alias("_params"))
    numbered = df.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return numbered.join(packed, "_block").select(*df.columns, F.inline("_params"))


def join_in_parts(rows: DataFrame, table: DataFrame, key: str, spread: list[str], parts: int = 64) -> DataFrame:
    """Left join of ``rows`` with ``table`` (one row per ``key``) that no frequent key slows down.

    Rows are dealt into ``parts`` by a hash of the columns ``spread``. Each key is
    looked up once per part, and rows then meet the answer of their own part, so
    the orders of a shared account lie in ``parts`` tasks instead of one.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*spread), F.lit(parts)))
    answers = dealt.select("_part", key).distinct().join(table, key)
    return dealt.join(answers, ["_part", key], "left").drop("_part")
