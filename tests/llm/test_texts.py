"""Operators on texts against brute force, over small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from cohortlens.llm import exact_dedup, language_id, language_model, pieces, quality, simhash_dedup, training
from cohortlens.llm.components import components

SCHEMA = "doc_id long, text string, lang string, row int, key string, part int"


def made_up(n: int = 60) -> list[tuple]:
    """Invented texts: copies, near copies, repeated rows, nulls, and an empty one."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(n):
        text = " ".join(rng.choices(words, k=rng.randrange(1, 200)))
        rows += [(i, text, "xx", 1, "k", 2)]
        if i % 5 == 0:
            rows += [(1000 + i, text.upper(), None, 1, None, 2), (2000 + i, text + " tail", "xx", None, "k", 2)]
    return rows + [(7, rows[9][1], "xx", 1, "k", 2), rows[3], rows[3], (None, "alone", "xx", 1, "k", 2), (5000, None, None, None, None, None), (5001, "", "xx", 1, "k", 2)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(5)


def normal(text):
    return (text or "").encode().lower()


def test_exact_duplicates_keep_the_largest_id(spark, docs):
    groups: dict[bytes, list] = {}
    for doc_id, text, *_ in made_up():
        groups.setdefault(normal(text), []).append(doc_id)
    found = exact_dedup.exact_duplicates(docs, fan_in=2).collect()
    assert len(found) == docs.count()
    digest = {hashlib.sha256(t).digest(): (max((i for i in ids if i is not None), default=None), len(ids)) for t, ids in groups.items()}
    assert all((r.keep_id, r.group_size) == digest[bytes(r.key[:32])] for r in found)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(normal(r.text) for r in kept.collect()) == Counter(groups.keys())


@pytest.mark.parametrize("largest", [simhash_dedup.LARGEST_BUCKET, 16])
def test_close_fingerprints_are_linked_however_full_their_bucket(spark, largest):
    rng = np.random.default_rng(1)
    start = rng.integers(-(2**63), 2**63 - 1, 40)
    near = np.concatenate([start ^ np.bitwise_or.reduce(1 << rng.integers(0, 63, (k, 40)), axis=0) for k in (2, 3, 6)])
    crowd = start[0] ^ np.bitwise_or.reduce(1 << rng.integers(0, 63, (3, 150)), axis=0)
    prints = np.unique(np.r_[start, near, crowd])
    group = {int(p): int(p) for p in prints}
    for _ in range(len(prints)):
        old = dict(group)
        for p in prints:
            close = prints[np.bitwise_count((prints ^ p).view(np.uint64)) <= 4]
            low = min(group[int(c)] for c in close)
            group |= {int(c): low for c in close}
        if old == group:
            break
    links = simhash_dedup.close_links(spark.createDataFrame([(int(p),) for p in prints], "print long"), largest=largest)
    roots = {r.node: r.root for r in components(links).collect()}
    assert {p: roots.get(p, p) for p in group} == group


@pytest.mark.parametrize("tail", [1, 2, 3])
def test_an_overfull_bucket_is_passed_on_whole_across_batches(tail):
    full, small = [(1, 5, i) for i in range(20 + tail)], [(1, 6, 100), (1, 6, 101), (1, 7, 200)]
    batches = [pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["mask", "bits", "print"]) for rows in (full[:20], full[20:] + small)]
    found = pa.Table.from_batches(simhash_dedup._link(4, 16)(iter(batches))).to_pylist()
    assert sorted(r["print"] for r in found if r["other"] is None) == list(range(20 + tail))
    assert [(r["print"], r["other"]) for r in found if r["other"] is not None] == [(100, 101)]


def test_near_duplicates_leave_one_document_each(spark, docs):
    found = simhash_dedup.near_duplicates(docs).collect()
    assert all(r["print"] == simhash_dedup.fingerprint((dict((d[0], d[1]) for d in made_up() if d[0] != 7).get(r.doc_id) or "").encode()) for r in found if r.doc_id not in (7, None))
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.group for r in found})


def test_pieces_are_those_of_the_library_for_any_chunk(spark):
    rng = random.Random(3)
    letters = "the of and  \n\t\r;)({ é中🙂aaabbe  ing.!"
    texts = [None, "", " ", "a" * 900, "ab" * 400, " " * 200] + ["".join(rng.choices(letters, k=rng.randrange(600))) for _ in range(40)]
    model = pieces.PieceModel(pieces.default_model())
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = pieces.encode(docs.withColumn("chunk", F.lit(9)), model, chunk=50)
    rows = encoded.withColumn("decoded", pieces.decode(spark, F.col("token_ids"), F.col("chunk"), model)).orderBy("doc_id", "chunk").collect()
    ids, back = {}, {}
    for r in rows:
        ids[r.doc_id] = ids.get(r.doc_id, []) + r.token_ids
        back[r.doc_id] = back.get(r.doc_id, "") + r.decoded
    assert max(r.chunk for r in rows) > 10
    assert all(ids[i] == library.encode(t or "") and back[i] == (t or "") for i, t in enumerate(texts))


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_likelihoods_follow_the_counts_of_training_texts(spark, docs, order):
    rows = [r for r in made_up()]
    learn = lambda i: i is not None and i % 3 != 0
    words = lambda t: tuple(normal(t).split()) + (b"\n",)
    counts = Counter()
    for i, t, *_ in rows:
        if learn(i):
            text = (b"\n", *words(t))
            counts.update((w,) for w in text[1:])
            counts.update(text[a : a + n] for n in range(2, order + 1) for a in range(len(text) - n + 1))
    one = {k[0]: n for k, n in counts.items() if len(k) == 1}
    total = sum(one.values())

    def chance(state, word):
        if not state:
            return (one.get(word, 0) + 1) / (total + len(one) + 1)
        return (counts[*state, word] + 30 * chance(state[1:], word)) / (counts[state] + 30)

    expected = Counter()
    for i, t, *_ in rows:
        text = (b"\n", *words(t))
        score = sum(math.log10(chance(text[max(at - order + 1, 0) : at], text[at])) for at in range(1, len(text)))
        base = sum(math.log10(chance((), w)) for w in text[1:])
        expected[i, learn(i), len(text) - 1, sum(w in one for w in text[1:]), round(base, 6), round(score, 6)] += 1
    found = language_model.text_scores(docs, F.col("doc_id") % 3 != 0, order=order).collect()
    assert Counter((r.doc_id, r.learned, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in found) == expected
    assert {r.train_tokens for r in found} == {total}


def test_models_tell_held_out_texts_apart(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(docs, ~held, rows=600)
    right = docs.filter(held).select((language_id.language(spark, F.col("text"), model)["lang"] == F.col("lang")).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.95
    labels = spark.read.parquet(f"{small}/labels.parquet")
    scorer = quality.train(docs, labels, ~held)
    scored = docs.filter(held).join(labels, "doc_id").select("quality", quality.quality_score(spark, F.col("text"), scorer).alias("score")).collect()
    good, bad = (np.array([r.score for r in scored if r.quality == q]) for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.85
    odd = spark.createDataFrame([(None,), ("",), ("12 !!",), ("² ½",)], "text string")
    judged = odd.select(language_id.language(spark, F.col("text"), model).alias("l"), quality.quality_score(spark, F.col("text"), scorer).alias("q")).collect()
    assert all(r.l.lang == "und" and r.l.score == 0 and 0 <= r.q <= 1 for r in judged)


def test_word_vectors_sum_the_neighbours_of_every_document(spark):
    texts = ["a b c a", "", None, "b a", "c 12 a!", "a"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    index, near = quality.index_vectors().astype(float), {}
    for text in texts:
        words = quality.word_slots((text or "").encode()).tolist()
        for i, word in enumerate(words):
            near[word] = near.get(word, 0) + sum(index[words[j]] for j in range(max(0, i - 2), min(len(words), i + 3)) if j != i)
    unit = lambda v: v / max(np.linalg.norm(v), 1e-6)
    vectors = quality.word_vectors(docs)
    for word, context in near.items():
        assert np.allclose(vectors[word], unit(index[word]) + unit(context), atol=1e-5)


def test_words_are_whole_across_the_pieces_of_a_long_text(monkeypatch):
    text = b"some words, 12 of them  (made up) " * 9
    whole = quality.word_slots(text)
    monkeypatch.setattr(quality, "PIECE", 11)
    assert quality.word_slots(text).tolist() == whole.tolist()


def test_fingerprints_follow_their_definition(spark):
    texts = ["One two THREE four five", "a b", "", None, "x x x x x x x", "é É  ü\tz\n" * 30, " ".join(str(i % 37) for i in range(500))]

    def expected(text):
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r["print"] % 2**64 for r in simhash_dedup.near_duplicates(docs).collect()}
    assert found == {i: expected(text) for i, text in enumerate(texts)}


def test_training_rows_are_bounded_though_ids_repeat(spark):
    # Made-up documents that all share an id, and a column that is named like one of the sample's own.
    docs = spark.range(50).select(F.lit(1).alias("doc_id"), F.col("id").cast("string").alias("text"), F.lit("xx").alias("lang"), F.lit(0).alias("id"))
    found = training.labelled_sample(docs, "doc_id", "text", "lang", F.lit(True), 5, 100)
    assert found == [(t, "xx") for t in sorted(str(i).encode() for i in range(50))[:5]]


def test_only_drawn_texts_are_joined_to_their_labels(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    labels = spark.range(0, 50, 2).select(F.col("id").alias("doc_id"), (F.col("id") % 4).alias("mark"))
    how = (docs, "doc_id", "text", "mark", F.col("doc_id") < 40, 5, 100, labels)
    plan = training.drawn_texts(*how)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Join Inner") < plan.index("Join LeftSemi")
    found = training.labelled_sample(*how)
    assert len(found) == 5 and all(int(t) < 40 and int(t) % 4 == mark for t, mark in found)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    model = pieces.PieceModel(pieces.default_model())
    for found in (exact_dedup.drop_exact_duplicates(none), simhash_dedup.drop_near_duplicates(none), language_model.text_scores(none, F.lit(True)), pieces.encode(none, model)):
        assert found.count() == 0
