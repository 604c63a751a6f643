"""Conversation repair against a search that keeps whole repairs."""

from __future__ import annotations

import random

from reelsync.llm import conversation_repair
from tests.llm import plain

# made-up turns; roles and texts are drawn from these
ROLES = ["system", "user", "user", "assistant", "assistant", "tool", "", None]
TEXTS = ["a.", "b", "c!", "d?", "e.\n", "f.", "g.", " \t", None, "h.", "i", "j."]


def test_random_conversations(spark):
    draw = random.Random(3)
    rows = [(conv, turn, draw.choice(ROLES), draw.choice(TEXTS)) for conv in range(150) for turn in range(draw.choice([1, 2, 5, 9, 30]))]
    turns = spark.createDataFrame(draw.sample(rows, len(rows)), "conv_id long, turn long, role string, text string")
    asked = spark.createDataFrame([(conv,) for conv in [*range(151), 0]], "conv_id long")
    found = {r["conv_id"]: r.asDict() for r in conversation_repair.repair_conversations(turns, asked).collect()}
    expected = {conv: {"conv_id": conv, "gaps": 0, **plain.repair([(r or "", t or "") for c, _, r, t in rows if c == conv])}
                for conv in range(151)}
    assert found == expected


def test_a_conversation_that_spans_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        rows = [("long", 2 * i, "assistant" if i % 2 else "user", f"turn {i}.") for i in range(5000)]
        turns = spark.createDataFrame([*rows, ("other", None, "user", "x."), ("other", 4, "user", "y"), ("other", 4, "user", "y")],
                                      "conv_id string, turn int, role string, text string").repartition(4)
        found = {r["conv_id"]: r for r in conversation_repair.repair_conversations(turns, turns).collect()}
        assert found["long"]["gaps"] == 4999 and found["long"]["audit"] == "K" * 5000
        assert found["long"]["repaired_sha256"] == plain.repair([r[2:] for r in rows])["repaired_sha256"]
        assert (found["other"]["gaps"], found["other"]["duplicate"], found["other"]["audit"]) == (0, 1, "DDD")
        report = conversation_repair.repair_report(turns)
        repaired = conversation_repair.repaired_turns(turns, report).where("conv_id = 'long'")
        assert [r["place"] for r in repaired.orderBy("place").collect()] == list(range(5000))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.repair_conversations(none, none).isEmpty()
