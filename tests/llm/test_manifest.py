"""The Merkle manifest against a tree built in memory."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelsync.llm import manifest
from tests.llm import plain

COLUMNS = ["doc_id", "source", "text"]


@pytest.mark.parametrize("levels", [1, 6])
def test_changed_rows_are_found(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** levels)
    sizes = {None: 1, "": 2, "a": 40, "é": 4, "b": 28}
    rows = [(len(source or "") * 1000 + i * 7, source, None if i == 3 else f"text {i}\n") for source, n in sizes.items()
            for i in range(n)]
    rows = [(1_000_000 * k + i, source, text) for k, (i, source, text) in enumerate(rows)]
    changed = {rows[5][0]: (*rows[5][:2], "other"), rows[-1][0]: (*rows[-1][:2], None)}
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    now = spark.createDataFrame([changed.get(r[0], r) for r in rows], docs.schema)
    found = manifest.verify(manifest.build_manifest(docs, COLUMNS), now, COLUMNS).select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")), "folded_root", "verified")
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == plain.manifest(rows, changed)


def test_repeated_and_missing_rows(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, None, None), (2, "a", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    made = manifest.build_manifest(docs, COLUMNS)
    assert [r["verified"] for r in manifest.verify(made, docs, COLUMNS).collect()] == [True] * 5
    gone = manifest.verify(made, docs.where("doc_id = 1"), COLUMNS)
    assert sorted((r["doc_id"] or 0, r["verified"]) for r in gone.collect()) == [(0, False), (1, True), (1, True), (1, True), (2, False)]
    assert manifest.build_manifest(docs.limit(0), COLUMNS).isEmpty()
