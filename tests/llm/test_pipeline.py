"""The whole corpus pipeline over small folders of invented documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from cohortlens.llm import pieces

DOCS = "doc_id long, source string, lang string, n_chars int, text string"


def write_folder(spark, folder, docs, labels):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture()
def corpus():
    """Made-up texts: good ones of common words, bad ones of signs and digits, copies, near copies, nulls and empty texts."""
    rng = random.Random(5)
    words, noise = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)], ["$$", "!!", "0", "77", "buy", "x9"]
    docs, labels = [], []
    for i in range(240):
        good = i % 3 > 0
        text = " ".join(rng.choices(words if good else noise, k=rng.randrange(80, 160)))
        docs.append((i, f"s{i % 4}", "xx", len(text), text))
        labels.append((i, int(good)))
    copies = [(1000 + i, "s1", "xx", 0, docs[i][4].upper()) for i in (1, 2, 4)] + [(2000, "s2", "xx", 0, docs[5][4] + " end")]
    return docs + copies + [docs[7], (3000, None, None, None, None), (3001, "s0", None, 0, "")], labels


def test_each_stage_takes_what_the_one_before_it_kept(spark, corpus, scratch):
    docs, labels = corpus
    folder = write_folder(spark, scratch, docs, labels)
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality classifier", "exact dedup", "SimHash near-dedup", "mixing sources to target weights", "SentencePiece encoding"
    ]
    kept, ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, folder))
        assert kept.columns == ["doc_id", "source", "lang", "n_chars", "text"]
        ids.append([r.doc_id for r in kept.select("doc_id").collect()])
    good, exact, near, mixed = ids
    marked = dict(labels)
    assert sum(marked.get(i) == 1 for i in set(good)) >= 150 and sum(marked.get(i) == 0 for i in good) <= 8
    assert set(mixed) <= set(near) <= set(exact) <= set(good)
    assert len(exact) == len(set(exact)) and len({1, 1001} & set(exact)) == 1
    assert len({5, 2000} & set(near)) <= 1 < len({5, 2000} & set(exact))

    texts = {i: text or "" for i, *_, text in docs}
    model = pieces.PieceModel(pieces.default_model())
    encoded = corpus_pipeline.run(spark, folder)
    found = encoded.select("doc_id", "chunk", pieces.decode(spark, encoded.token_ids, encoded.chunk, model).alias("part")).collect()
    assert {r.doc_id for r in found} == set(mixed)
    assert all(r.part.split() == texts[r.doc_id].split() for r in found)


def test_no_documents_give_no_tokens(spark, scratch):
    assert corpus_pipeline.run(spark, write_folder(spark, scratch, [], [])).count() == 0
