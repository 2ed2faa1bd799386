"""Token ids written and read back, against the tokenizer's own ids."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlens.llm import token_files
from cohortlens.llm.tables import scratch_path

END = 7
ODD = [None, "", " ", "   ", "a", "one  two   three\n\n four\t five ", "it's 12 o'clock!?  ", "zero\x1cwidth \x85 next line", "x" * 5000, "日本語 текст ß", "a<|endoftext|> b  <|endoftext|>", "line\r\n  line\n \n"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(token_files.default_tokenizer())


def texts() -> list[str | None]:
    draw = random.Random(3)
    pieces = ["word", "Wörter", " ", "  ", "\n", "'ll", "42", "—", "\t", " ", "<|endoftext|>", "\x1f", "!", "é"]
    return ODD + ["".join(draw.choices(pieces, k=draw.randint(1, 60))) for _ in range(300)]


def test_cutting_texts_into_units_changes_no_ids(tokenizer):
    encoder = token_files.TextEncoder(tokenizer.to_str())
    for text in texts():
        assert np.frombuffer(encoder.encode(text or ""), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_planes_give_the_same_ids():
    ids = np.random.default_rng(0).integers(0, 2**32, 1000, np.uint32).astype("<u4").tobytes()
    assert token_files.unpack(token_files.pack(ids), 1000) == ids


@pytest.mark.parametrize("block_ids", [5, 2**16])
def test_round_trip(spark, tokenizer, block_ids):
    rows = [(i * 3 - 50, t, "other") for i, t in enumerate(texts())]
    random.Random(5).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)
    path = scratch_path(spark)
    token_files.write_token_ids(docs, path, token_files.default_tokenizer(), END, block_ids=block_ids)
    got = sorted(token_files.read_token_ids(spark, path).collect())
    start = 0
    assert len(got) == len(rows)
    for (doc, text, _), r in zip(sorted(rows, key=lambda r: r[0]), got, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [END]
        assert (r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (doc, start, len(ids), ids)
        start += len(ids)
    blocks = spark.read.parquet(f"{path}/blocks").collect()
    assert all(b.n == block_ids for b in blocks if (b.part, b.at + b.n) in {(c.part, c.at) for c in blocks})


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "b"), (1, "b"), (1, "a"), (None, "c")], "doc_id long, text string")
    path = scratch_path(spark)
    token_files.write_token_ids(docs, path, token_files.default_tokenizer(), END)
    got = sorted(token_files.read_token_ids(spark, path).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start) for r in got] == [(None, 0), (1, 2), (1, 4), (1, 6)]
    assert len({zlib.crc32(r.ids) for r in got}) == 3
    path = scratch_path(spark)
    token_files.write_token_ids(docs.limit(0), path, token_files.default_tokenizer(), END)
    assert token_files.read_token_ids(spark, path).count() == 0
