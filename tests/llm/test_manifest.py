"""The manifest against trees built node by node, for rows made up here."""

from __future__ import annotations

import hashlib
import random

import pytest

from cohortlens.llm import manifest as merkle

SCHEMA = "doc_id long, lang string, text string, slot string"


def digest(*nodes: str) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def row_digest(row) -> str:
    texts = [None if v is None else str(v) for v in row[:3]]
    return digest("".join("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def root_and_proofs(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of a tree and what each of its leaves is hashed with on the way up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            proofs[i] += nodes[place ^ 1 : (place ^ 1) + 1]
        at = [place // 2 for place in at]
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def expected(rows) -> dict:
    langs = sorted({r[1] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: sorted({r[0]: r for r in rows if r[1] == lang}.values()) for lang in langs}
    built = {lang: root_and_proofs([row_digest(r) for r in trees[lang]]) for lang in langs}
    root, above = root_and_proofs([built[lang][0] for lang in langs])
    return {
        (r[0], r[1]): (i, row_digest(r), built[lang][0], root, digest(*built[lang][1][i], *above[k]))
        for k, lang in enumerate(langs)
        for i, r in enumerate(trees[lang])
    }


def found(spark, rows):
    leaves = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", merkle.leaf("doc_id", "lang", "text"))
    out = merkle.manifest(leaves).withColumn("sum", merkle.proof_digest("proof")).withColumn("folded", merkle.folded_root("leaf", "proof"))
    return out.collect()


@pytest.mark.parametrize("bits", [4, 10])
def test_equals_trees_built_node_by_node(spark, monkeypatch, bits):
    monkeypatch.setattr(merkle, "ARRAY_BITS", bits)
    monkeypatch.setattr(merkle, "DIRECTORY_BITS", bits)
    draw = random.Random(1)
    ids = draw.sample(range(-300, 3000), 130) + [2**62, -(2**62), 63, 64, 2**63 - 1]
    # Sizes around powers of two, one tree of a single row, and names that only bytes tell apart.
    langs = ["en"] * 65 + ["de"] * 33 + [None] * 17 + ["Z"] * 16 + ["é"] * 1 + [""] * 3
    rows = [(i, lang, draw.choice([None, "", "same", f"text {i}"]), "own") for i, lang in zip(dict.fromkeys(ids), langs)]
    want = expected(rows)
    got = found(spark, rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.slot, r.leaf.hex(), r.subroot.hex(), r.root.hex(), r["sum"].hex()) == want[r.doc_id, r.lang]
        assert r.folded == r.root


def test_repeated_and_missing_ids(spark):
    rows = [(1, "en", "a", ""), (1, "en", "a", ""), (2, "en", "b", ""), (2, "en", "c", ""), (None, "en", "d", ""), (None, "fr", "e", "")]
    got = found(spark, rows)
    assert len(got) == len(rows)
    assert all(r.slot is r.proof is r.subroot is r.root is r.folded is None for r in got if r.doc_id is None)
    assert [r.folded == r.root for r in got if r.doc_id == 1] == [True, True]
    # One of two rows that share an id but not their text stands in the tree.
    assert sorted(r.folded == r.root for r in got if r.doc_id == 2) == [False, True]


def test_any_change_leads_to_another_root(spark):
    rows = [(i, "en", f"text {i}", "") for i in range(9)]
    leaves = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", merkle.leaf("doc_id", "lang", "text"))
    changed = merkle.manifest(leaves).withColumn("other", merkle.leaf("doc_id", "lang", "slot"))
    assert all(r.folded != r.root for r in changed.select("root", merkle.folded_root("other", "proof").alias("folded")).collect())


def test_an_empty_table_has_no_manifest(spark):
    assert found(spark, []) == []
