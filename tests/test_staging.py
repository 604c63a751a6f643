"""Intermediate tables: what stays in the shared folder after a job of several steps."""

from __future__ import annotations

import os

import pytest

from reelsync.session import shared_root
from reelsync.sinks.staging import stage, stage_result


def _tables(spark) -> set[str]:
    folder = f"{shared_root(spark)}/reelsync/staging"
    return set(os.listdir(folder)) if os.path.exists(folder) else set()


def test_only_the_result_stays(spark):
    before = _tables(spark)

    def inner():
        return stage(spark.range(10), "numbers").where("id > 3")

    def outer():
        return stage_result(inner, "inner").where("id > 5")

    assert sorted(r["id"] for r in stage_result(outer, "outer").collect()) == [6, 7, 8, 9]
    assert [name[:5] for name in _tables(spark) - before] == ["outer"]


def test_nothing_stays_of_a_job_that_fails(spark):
    before = _tables(spark)

    def broken():
        stage(spark.range(3), "numbers")
        raise ValueError("made-up failure")

    with pytest.raises(ValueError):
        stage_result(broken, "result")
    assert _tables(spark) == before
    stage(spark.range(3), "later")
    assert len(_tables(spark) - before) == 1
