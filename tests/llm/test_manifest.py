"""Merkle manifests against trees built by hand."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quarry.llm import manifest
from quarry.llm.manifest import folded_root, merkle_manifest, record_digest


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root of ``leaves``, and each leaf's siblings level by level."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for leaf, place in enumerate(at):
            first = place - place % 8
            proofs[leaf].append(("".join(level[first:place]), "".join(level[place + 1 : first + 8])))
            at[leaf] = place // 8
        level = [digest("".join(level[n : n + 8])) for n in range(0, len(level), 8)]
    return level[0], proofs


@pytest.mark.parametrize("block_levels", [0, 1, 4])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, block_levels):
    # few leaves per block: several rounds of exchange, with short last subtrees
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    sizes = {None: 1, "de": 8, "en": 203, "fr": 65, "é": 2, "": 10, "x": 64} | {f"l{n}": 1 for n in range(4)}
    rows = [(lang, n * 3, digest(f"{lang}{n}"), n) for lang, size in sizes.items() for n in range(size)]
    frame = spark.createDataFrame(rows, "lang string, doc_id long, leaf string, tree int").repartition(5)
    found = {(r.tree, r.leaf): r for r in merkle_manifest(frame, keep=("tree",)).withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()}
    assert len(found) == len(rows)
    langs = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([leaf for own, _, leaf, _ in rows if own == lang]) for lang in langs}
    root, last = plain_tree([trees[lang][0] for lang in langs])
    for lang, _, leaf, n in rows:
        row = found[n, leaf]
        proof = [tuple(level) for level in row.proof]
        assert (row.subroot, row.root, row.folded) == (trees[lang][0], root, root)
        assert proof == trees[lang][1][n] + last[langs.index(lang)]


def test_record_digest(spark):
    row = spark.createDataFrame([(12, None, "é\n", "")], "a long, b string, c string, d string")
    assert row.select(record_digest(*[F.col(c) for c in "abcd"])).first()[0] == digest("2:12-3:é\n0:")


def test_odd_rows(spark):
    empty = spark.createDataFrame([], "lang string, doc_id long, leaf string")
    assert merkle_manifest(empty).isEmpty()
    rows = spark.createDataFrame([("en", None, "b"), ("en", None, "a"), ("en", 1, "c"), ("en", 1, "c")], "lang string, doc_id long, leaf string")
    assert {r.root for r in merkle_manifest(rows).collect()} == {digest("abcc")}
