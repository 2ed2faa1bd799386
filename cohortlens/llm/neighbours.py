"""Approximate nearest neighbours by inner product.

A neighbour of a neighbour is likely a neighbour. Starting from random groups,
all vectors repeatedly meet the neighbours of their neighbours and keep the
best, which gives a graph of close vectors (NN-descent). A query walks that
graph greedily: it visits the best vectors it knows and learns their
neighbours. Both run on vectors of one byte a component; what is found is
ranked again by exact inner products. Queries that find too few neighbours on
the graph are compared with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.tables import lookup, stored

DEGREE = 32
MEETING = 64
BEST_OF_MEETING = 5
ROUNDS = 6
BEAM = 160
STEPS = 5
# Numbers held at once where queries are compared with all vectors.
BLOCK = 2**22

LINK = pa.schema([("id", pa.int64()), ("other", pa.int64()), ("score", pa.float32()), ("seen", pa.bool_())])
LINKS = "id long, other long, score float, seen boolean"


def encode_vector(vector: list[float]) -> bytes:
    """A vector's scale and its components as one signed byte each."""
    values = np.asarray(vector, np.float64)
    scale = np.abs(values).max() / 127
    return np.float32(scale).tobytes() + np.rint(values / scale).astype(np.int8).tobytes()


def decode_vectors(codes: list[bytes]) -> np.ndarray:
    raw = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)
    return raw[:, 4:].view(np.int8).astype(np.float32) * np.ascontiguousarray(raw[:, :4]).view(np.float32)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches of a sorted stream cut so that rows with the same first column stay together."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        keys = table[0].to_numpy()
        last = int(np.searchsorted(keys, keys[-1])) if keys.size else 0
        held = table.slice(last)
        if last:
            yield table.slice(0, last)
    if held is not None and held.num_rows:
        yield held


def _groups(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])


def _links(ids: np.ndarray, others: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(others), pa.array(scores.astype(np.float32)), pa.array(np.zeros(len(ids), bool))], schema=LINK)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Those who meet in one place are compared; each learns of the best that beat the worst it has.

    Where more than ``MEETING`` meet, they are compared in parts of about equal size.
    """
    for table in _runs(batches):
        at, ids, worst = (table[c].to_numpy() for c in ("at", "id", "worst"))
        codes, found = table["code"].to_pylist(), []
        starts = _groups(at)
        sizes = np.diff(np.r_[starts, at.size])
        parts = -(-sizes // MEETING)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + nth * np.repeat(sizes, parts) // np.repeat(parts, parts)
        for start, end in zip(starts, np.r_[starts[1:], at.size]):
            here, vectors = ids[start:end], decode_vectors(codes[start:end])
            scores = vectors @ vectors.T
            scores[here[:, None] == here] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :BEST_OF_MEETING]
            top = np.take_along_axis(scores, best, axis=1)
            row, column = np.nonzero(top > worst[start:end, None])
            found.append((here[row], here[best[row, column]], top[row, column]))
        if found:
            yield _links(*(np.concatenate(x) for x in zip(*found)))


def _best(size: int):
    """The ``size`` best different links of each id, from rows sorted by id, then best first."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches):
            ids, others = table["id"].to_numpy(), table["other"].to_numpy()
            table = table.filter(pa.array(np.r_[True, (ids[1:] != ids[:-1]) | (others[1:] != others[:-1])]))
            ids = table["id"].to_numpy()
            starts = _groups(ids)
            rank = np.arange(ids.size) - np.repeat(starts, np.diff(np.r_[starts, ids.size]))
            yield from table.filter(pa.array(rank < size)).cast(LINK).to_batches()

    return best


def best_links(links: DataFrame, size: int) -> DataFrame:
    return links.repartition("id").sortWithinPartitions("id", F.desc("score"), "other", F.desc("seen")).mapInArrow(_best(size), LINKS)


def neighbour_graph(codes: DataFrame, count: int) -> DataFrame:
    """The ``DEGREE`` best links found for each of the ``count`` rows (``id``, ``code``)."""
    groups = max(1, count // MEETING)
    places = codes.select("id", "code", F.explode(F.sequence(F.lit(1), F.lit(3))).alias("round"), F.lit(float("-inf")).cast("float").alias("worst"))
    meeting = places.withColumn("at", F.pmod(F.xxhash64("id", "round"), F.lit(groups)) * 3 + F.col("round"))
    graph = None
    for turn in range(ROUNDS):
        if graph is not None:
            known = graph.groupBy("id").agg(F.min("score").alias("worst"), F.count("*").alias("n"))
            worst = F.when(F.col("n") < DEGREE, F.lit(float("-inf"))).otherwise(F.col("worst")).cast("float").alias("worst")
            pairs = graph.select(F.explode(F.array(F.struct(F.col("id").alias("at"), F.col("other").alias("id")), F.struct(F.col("other").alias("at"), "id"))).alias("pair"))
            meeting = pairs.select("pair.*").join(codes.join(known, "id").select("id", "code", worst), "id")
        meeting = meeting.select("at", "id", "code", "worst")
        # Where more meet than are compared at once, chance decides who is compared with whom.
        learned = meeting.repartition("at").sortWithinPartitions("at", F.xxhash64("id", "at", F.lit(turn)), "id").mapInArrow(_meet, LINKS)
        graph = stored(best_links(learned if graph is None else graph.union(learned), DEGREE))
    return graph


def _pack_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _runs(batches):
        at, ids, codes = table["at"].to_numpy(), table["id"].to_numpy(), table["code"].to_pylist()
        starts = _groups(at)
        cuts = list(zip(starts, np.r_[starts[1:], at.size]))
        yield pa.RecordBatch.from_arrays([pa.array(at[starts]), pa.array([ids[a:b].tobytes() for a, b in cuts]), pa.array([b"".join(codes[a:b]) for a, b in cuts])], ["at", "ids", "codes"])


def _visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each query learns from the neighbours of a vector it visits."""
    for batch in batches:
        found = []
        for query, code, worst, ids, codes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            others = np.frombuffer(ids, np.int64)
            size = len(codes) // len(others)
            scores = decode_vectors([codes[i : i + size] for i in range(0, len(codes), size)]) @ decode_vectors([code])[0]
            good = (scores > worst) & (others != query)
            found.append((np.full(good.sum(), query), others[good], scores[good]))
        if found:
            yield _links(*(np.concatenate(x) for x in zip(*found)))


def search_graph(graph: DataFrame, codes: DataFrame, queries: DataFrame) -> DataFrame:
    """The ``BEAM`` best links that each of ``queries`` (``id``) finds by walking the graph from its own place."""
    packed = graph.select(F.col("id").alias("at"), F.col("other").alias("id")).join(codes, "id").select("at", "id", "code")
    packed = stored(packed.repartition("at").sortWithinPartitions("at").mapInArrow(_pack_neighbours, "at long, ids binary, codes binary"))
    asking = stored(queries.join(codes, "id").select("id", "code"))
    known = stored(graph.join(queries, "id", "left_semi"))
    for _ in range(STEPS):
        full = known.groupBy("id").agg(F.when(F.count("*") < BEAM, F.lit(float("-inf"))).otherwise(F.min("score")).alias("worst"))
        visits = known.filter("not seen").select("id", F.col("other").alias("at")).join(asking.join(full, "id"), "id")
        learned = visits.join(packed, "at").select("id", "code", "worst", "ids", "codes").mapInArrow(_visit, LINKS)
        known = stored(best_links(known.withColumn("seen", F.lit(True)).union(learned), BEAM))
    return known


def _scan(size: int):
    """The ``size`` best of each part's vectors for each query, from rows sorted by part, the vectors before the queries, then by id."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            at, asks, ids = (batch[c].to_numpy(zero_copy_only=False) for c in ("at", "asks", "id"))
            vectors = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
            starts = _groups(2 * at + asks)
            for start, end in zip(starts, np.r_[starts[1:], at.size]):
                if at[start] != part:
                    part, held = at[start], []
                if not asks[start]:
                    held.append((ids[start:end], vectors[start:end]))
                    continue
                if not held:
                    continue
                held = [tuple(np.concatenate(x) for x in zip(*held))]
                others, known = held[0]
                step = max(1, BLOCK // len(others))
                for a in range(start, end, step):
                    here = ids[a : min(a + step, end)]
                    scores = vectors[a : a + len(here)] @ known.T
                    scores[here[:, None] == others] = -np.inf
                    best = np.argsort(-scores, axis=1, kind="stable")[:, :size]
                    top = np.take_along_axis(scores, best, axis=1)
                    row, column = np.nonzero(top > -np.inf)
                    yield _links(here[row], others[best[row, column]], top[row, column])

    return scan


def search_all(vectors: DataFrame, queries: DataFrame, count: int, length: int, size: int) -> DataFrame:
    """Links of ``queries`` (``id``) to the ``size`` best of each part of all ``count`` ``vectors`` (``id``, ``vector``)."""
    parts = -(-count * length // BLOCK)
    known = vectors.select(F.pmod(F.xxhash64("id"), F.lit(parts)).alias("at"), F.lit(False).alias("asks"), "id", "vector")
    asking = vectors.join(queries, "id", "left_semi").select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")).alias("at"), F.lit(True).alias("asks"), "id", "vector")
    return known.union(asking).repartition("at").sortWithinPartitions("at", "asks", "id").mapInArrow(_scan(size), LINKS)


def nearest(rows: DataFrame, asked: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for each row for which ``asked`` holds: ``query_id``, ``rank``, id and ``score``.

    Nearness is the inner product of the vectors as given, in double precision;
    equal scores rank by smaller id. A row is never its own neighbour. Rows
    without an id, and vectors that are null, zero, or hold a null, infinite or
    undefined component take no part, nor do those of another length than most.
    Equal vectors are one place of the graph, so no number of copies slows it,
    and of each the ``k + 1`` smallest ids can be found, which is all that can
    rank. Rows that repeat an id and vector count once.
    """
    vector = F.col(vector_col)
    sound = vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    able = rows.filter(F.col(id_col).isNotNull() & sound).select(F.col(id_col).cast("long").alias("row"), vector.alias("vector"), F.coalesce(asked, F.lit(False)).alias("asked"))
    length = able.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    able = able.filter(F.size("vector") == (length.n if length else 0))

    @F.arrow_udf("binary")
    def code(vectors: pa.Array) -> pa.Array:
        return pa.array([encode_vector(v) for v in vectors.to_pylist()], pa.binary())

    distinct = stored(able.groupBy("vector").agg(F.min("row").alias("id"), F.max("asked").alias("asked")))
    codes = stored(distinct.select("id", code("vector").alias("code")))
    count = codes.count()
    graph, queries = neighbour_graph(codes, count), distinct.filter("asked").select("id")
    found = search_graph(graph, codes, queries)
    enough = found.groupBy("id").count().filter(F.col("count") >= min(k, count - 1))
    short = stored(queries.join(enough, "id", "left_anti"))
    if not short.isEmpty():
        found = found.join(short, "id", "left_anti").union(search_all(distinct.select("id", "vector"), short, count, length.n, 3 * k))

    # Exact scores of the best places, the query's own included.
    best = found.withColumn("nth", F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "other"))).filter(F.col("nth") <= 3 * k)
    pairs = best.select("id", "other").union(distinct.filter("asked").select("id", F.col("id").alias("other")))
    vectors = distinct.select("id", "vector")
    pairs = pairs.join(vectors, "id").join(vectors.select(F.col("id").alias("other"), F.col("vector").alias("to")), "other")
    product = F.aggregate(F.zip_with("vector", "to", lambda a, b: a.cast("double") * b.cast("double")), F.lit(0.0), lambda total, x: total + x)
    scored = pairs.select("id", "other", product.alias("score"))

    placed = able.select("row", "asked", "vector").distinct()
    first = F.row_number().over(Window.partitionBy("vector").orderBy("row"))
    members = placed.withColumn("nth", first).filter(F.col("nth") <= k + 1).join(distinct.select("vector", "id"), "vector").select(F.col("id").alias("other"), "row")
    order = Window.partitionBy("id").orderBy(F.desc("score"), "row")
    ranked = scored.join(members, "other").withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= k + 1)
    answers = ranked.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("nth", "row", "score"))).alias("found"))
    answers = answers.join(vectors, "id").select("vector", "found")
    each = lookup(placed.filter("asked").select("row", "vector"), answers, "vector", F.col("row"))
    others = F.slice(F.filter("found", lambda x: x["row"] != F.col("row")), 1, k)
    listed = each.select(F.col("row").alias("query_id"), F.posexplode(others).alias("nth", "hit"))
    return listed.select("query_id", (F.col("nth") + 1).alias("rank"), F.col("hit.row").alias(id_col), F.col("hit.score").alias("score"))
