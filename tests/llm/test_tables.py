"""Operators that deal out rows, judge urls and search vectors."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import pyarrow as pa
from pyspark.sql import functions as F

from cohortlens.llm import mixing, neighbours, queries, sharding, url_filter


def test_matrix_has_exact_sums_and_the_right_mean():
    rng = random.Random(0)
    draws = [sharding.communication_matrix([30, 0, 70], [50, 50], rng) for _ in range(2000)]
    assert all([sum(r) for r in m] == [30, 0, 70] and [sum(c) for c in zip(*m)] == [50, 50] for m in draws)
    first = np.array([m[0][0] for m in draws])
    assert abs(first.mean() - 15) < 0.3 and abs(first.var() - 30 * 0.25 * 70 / 99) < 0.8


def test_shards_hold_every_row_in_gapless_slots(spark):
    rows = spark.createDataFrame([(i % 50, None if i % 7 else "x", 3) for i in range(503)], "id long, task string, shard int").repartition(4)
    dealt = sharding.uniform_shards(rows, 4, rows_per_task=20).collect()
    assert Counter((r.id, r.task) for r in dealt) == Counter((r.id, r.task) for r in rows.collect())
    slots = [sorted(r.slot for r in dealt if r.shard == s) for s in range(4)]
    assert slots == [list(range(126)), list(range(126)), list(range(126)), list(range(125))]
    assert sharding.uniform_shards(rows.limit(0), 4).count() == 0


def test_equal_rows_are_spread_over_the_shards(spark):
    # In one partition, each of ten rows a hundred times; a map cannot be compared or hashed.
    rows = spark.range(1000, numPartitions=1).select((F.col("id") % 10).alias("value"), F.create_map(F.lit("k"), F.lit(1)).alias("tags"))
    dealt = Counter((r.value, r.shard) for r in sharding.uniform_shards(rows, 10).collect())
    # Each shard gets 10 of each value on average; more than 25 would come about once in 100,000 such cases.
    assert len(dealt) > 95 and max(dealt.values()) <= 25
    assert sum(n * n for n in dealt.values()) == pytest.approx(100 * (100 + 8.1), rel=0.05)


def test_documents_are_dealt_whole(spark, scratch, monkeypatch):
    # Made-up documents.
    texts = ["", None, "é" * 5000] + [f"text {i}" for i in range(60)]
    docs = spark.createDataFrame([(i, t, "xx", "web") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    dealt, deal = [], sharding.uniform_shards
    monkeypatch.setattr(sharding, "uniform_shards", lambda rows, *a: dealt.append(rows.columns) or deal(rows, *a))
    found = {r.doc_id: (r.size, r.text_crc32) for r in queries.uniform_shards(spark, scratch).collect()}
    assert dealt == [docs.columns]
    assert found == {i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}


def test_sources_appear_at_their_target_weights(spark):
    # Made-up sources: one holds most rows, one has no name, one is to be left out.
    source = F.when(F.col("id") < 3000, "big").when(F.col("id") < 3900, None).when(F.col("id") < 3990, "small").otherwise("out")
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), source.alias("source"), F.lit(1).alias("draw"), F.lit(2).alias("copy"))
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0), ("small", 2.0), ("out", 0.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"big", None, "small"}
    assert abs(counts["big"] - 1000) < 150 and abs(counts[None] - 1000) < 150 and abs(counts["small"] - 2000) < 220
    assert mixed.count() == mixed.distinct().count()
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_documents_repeat_as_often_as_poisson_numbers_do(spark):
    # A map cannot be hashed, and a column is named like one of the result's.
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.create_map(F.lit("k"), "id").alias("tags"), F.lit(9).alias("copy"))
    mixed = mixing.mix_sources(docs, spark.createDataFrame([("s", 1.0)], "source string, weight double"), size=1.7)
    times = Counter(Counter(r.doc_id for r in mixed.select("doc_id").collect()).values())
    times[0] = 6000 - sum(times.values())
    expected = [6000 * math.exp(-1.7) * 1.7**k / math.factorial(k) for k in range(6)]
    assert sum((times[k] - n) ** 2 / n for k, n in enumerate(expected)) < 25


def test_rules_agree_with_a_scan_of_all_of_them(spark):
    rng = random.Random(2)
    host = lambda n: ".".join(rng.choices("ab", k=rng.randrange(1, n)))
    path = lambda n: "".join(rng.choices(["/", "/", "x", "y"], k=rng.randrange(n)))
    rules = {(r.host, r.path): r for r in (url_filter.Rule(rng.choice(["allow", "block"]), host(4), "/" + path(4)) for _ in range(60))}
    urls = [f"http://{host(6)}/{path(7)}" for _ in range(500)]
    judged = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_filter.judge_url(spark, F.col("url"), list(rules.values())).alias("j")).collect()
    for r in judged:
        name, at = r.j.host, r.j.path
        fits = [x for x in rules.values() if ("." + name).endswith("." + x.host) and at.startswith(x.path)]
        best = max(fits, key=lambda x: (len(x.host) + len(x.path), len(x.host)), default=None)
        assert (r.j.rule, r.j.verdict) == ((best.host + best.path, best.verdict) if best else (None, "allow"))


def test_longest_rule_decides(spark):
    Rule = url_filter.Rule
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "Example.org", "/en/1"), Rule("allow", "a.com"), Rule("block", "a.com")]
    urls = {
        "http://X.Example.ORG/es/1?q": ("x.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12#a": ("example.org", "/en/12", "Example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://example.org": ("example.org", "", None, "allow"),
        "ftp://b.a.com?x": ("b.a.com", "", "a.com", "block"),
        "http://xorg/": ("xorg", "/", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    found = df.select("url", url_filter.judge_url(spark, F.col("url"), rules).alias("j")).collect()
    assert {r.url: tuple(r.j) for r in found} == urls


def test_nearest_vectors_agree_with_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(700, 12)).astype(np.float32)
    vectors[100:300] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [1.0]), (None, vectors[1].tolist()), (5, vectors[5].tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact, hits = vectors.astype(float), 0
    assert sorted(found) == list(range(0, 700, 20))
    for query, got in found.items():
        scores = exact @ exact[query]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:10]
        hits += len({i for i, _ in got} & set(order))
        assert len(got) == 10 and all(abs(scores[i] - s) < 1e-9 for i, s in got)
    assert hits >= 0.95 * 10 * len(found)


def test_every_query_finds_as_many_neighbours_as_asked(spark):
    rng = np.random.default_rng(2)
    scattered = rng.normal(size=(127, 12))
    clusters = np.repeat(rng.normal(size=(6, 12)), 10, axis=0) + rng.normal(size=(60, 12)) / 1000
    for vectors in (scattered, clusters):
        df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        found: dict[int, set] = {}
        for r in neighbours.nearest(df, F.lit(True)).collect():
            found.setdefault(r.query_id, set()).add(r.vec_id)
        assert sorted(found) == list(range(len(vectors))) and {len(x) for x in found.values()} == {20}
    scores = clusters @ clusters.T
    np.fill_diagonal(scores, -np.inf)
    assert all(found[i] == set(np.argsort(-scores[i])[:20]) for i in found)


def test_a_full_meeting_place_leaves_nobody_out():
    ids = np.arange(150)
    codes = [neighbours.encode_vector(v) for v in np.random.default_rng(3).normal(size=(150, 8))]
    place = pa.table({"at": np.ones(150, np.int64), "id": ids, "code": codes, "worst": np.full(150, -np.inf, np.float32)})
    learned = pa.Table.from_batches(neighbours._meet(iter(place.to_batches())))
    assert set(learned["id"].to_pylist()) == set(ids.tolist())


def test_comparing_with_all_vectors_joins_the_best_of_each_part(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 200)
    vectors = np.random.default_rng(4).normal(size=(90, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    links = neighbours.search_all(df, df.filter("id < 30").select("id"), 90, 8, 5).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    for i in range(30):
        found = sorted((r for r in links if r.id == i), key=lambda r: -r.score)[:5]
        assert [r.other for r in found] == np.argsort(-scores[i])[:5].tolist()
