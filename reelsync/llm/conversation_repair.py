"""Repairing the structure of conversations with the cheapest edits.

A training conversation is an optional system turn and then user and assistant in
turns, or nothing. Turns that are blank or repeat an earlier one must go; others can
be kept, given the other role or deleted, and missing turns inserted. ``COSTS`` says
what each edit costs; a truncated turn that stays costs extra.

The cost to finish a conversation depends only on which turn came last, so it is a
vector of four numbers. Less its smallest number it takes few different values,
and a table gives, for each value and each block of ``BLOCK`` turns, the value before
the block. A conversation is costed by one lookup per block, from its end; its edits
are then read from the front, where each block is expanded backward from the vector
at its end. So of equally cheap edits those first in the alphabet are found exactly.

Only a few bytes per turn of one conversation are held at once; the turns themselves
stream through. A conversation of any length is therefore served, though by one task,
as its turns have to be read in order.

Turns stand in the order of ``turn`` (nulls first), then of role and text. A null role
or text counts as empty, a null conversation is one of its own. No turns, no rows.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelsync.llm.words import BATCH_BYTES
from reelsync.sinks.staging import stage

COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}  # keep, change role, delete, insert
#: What a truncated turn costs that is not deleted.
TRUNCATED = 5
#: Turns per lookup.
BLOCK = 4

WHITE = " \t\n\x0b\x0c\r"
ROLES = "sua"  # initials; a role with another one has the number 3
FAULTS = ("none", "truncated", "blank", "duplicate")
SYMBOLS = 9  # a turn as the costs see it: whole or truncated with each role, or to be deleted
#: A turn's code is 4 * fault + role.
SYMBOL = bytes(min(code, 8) for code in range(16)).ljust(256, b"\0")

# What came last: nothing, the system, the user, the assistant. Each allows one next turn but the first.
ALLOWED = ({0: 1, 1: 2}, {1: 2}, {2: 3}, {1: 2})
NEXT = (2, 2, 3, 2)  # after an inserted turn, or one whose role was changed
NEXT_ROLE = ("user", "user", "assistant", "user")
END = (0, 2 * COSTS["I"], COSTS["I"], 0)


def _edits(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits of a turn: (initial, cost, state after it)."""
    yield "D", COSTS["D"], state
    if symbol < 8:
        extra = TRUNCATED if symbol >= 4 else 0
        if symbol % 4 in ALLOWED[state]:
            yield "K", COSTS["K"] + extra, ALLOWED[state][symbol % 4]
        yield "R", COSTS["R"] + extra, NEXT[state]


def _before(after: tuple[int, ...], symbol: int) -> list[int]:
    """The cost to finish from each state before a turn, given those after it."""
    costs = [min(cost + after[then] for _, cost, then in _edits(symbol, state)) for state in range(4)]
    for _ in range(3):  # turns inserted before it
        costs = [min(costs[state], COSTS["I"] + costs[NEXT[state]]) for state in range(4)]
    return costs


class BlockTables:
    """The vectors that occur, and what each block of turns makes of them."""

    def __init__(self):
        self.vectors: list[tuple[int, ...]] = [END]
        number, step = {END: 0}, []
        for vector in self.vectors:  # grows while it is read
            for symbol in range(SYMBOLS):
                costs = _before(vector, symbol)
                least = min(costs)
                normal = tuple(c - least for c in costs)
                if normal not in number:
                    number[normal] = len(self.vectors)
                    self.vectors.append(normal)
                step.append((number[normal], least))
        self.step = np.array(step).reshape(-1, SYMBOLS, 2)
        # [vector after, turns as a number of base SYMBOLS] -> vector before, cost to add
        self.then, self.cost = self.step[:, :, 0], self.step[:, :, 1]
        for _ in range(BLOCK - 1):
            first = self.step[self.then]  # vector after, turns, turn before them
            self.cost = (self.cost[:, :, None] + first[..., 1]).transpose(0, 2, 1).reshape(len(first), -1)
            self.then = first[..., 0].transpose(0, 2, 1).reshape(len(first), -1)
        self.expand = functools.cache(self._expand)

    def _expand(self, after: int, symbols: bytes, state: int) -> tuple[str, int]:
        """The edits of a few turns from ``state``, first in the alphabet among the cheapest, and the state after them."""
        vectors = [after]
        for symbol in reversed(symbols):
            vectors.append(int(self.step[vectors[-1], symbol, 0]))
        edits = ""
        for symbol, at in zip(symbols, reversed(vectors[:-1])):
            after_costs = self.vectors[at]
            before = _before(after_costs, symbol)
            while True:
                options = [(name, then) for name, cost, then in _edits(symbol, state)
                           if cost + after_costs[then] == before[state]]
                if before[state] == COSTS["I"] + before[NEXT[state]]:
                    options.append(("I", NEXT[state]))
                edit, state = min(options)
                edits += edit
                if edit != "I":
                    break
        return edits, state

    def repair(self, symbols: bytes) -> tuple[int, str]:
        """The least cost of a conversation and its edits."""
        head = len(symbols) % BLOCK
        turns = np.frombuffer(symbols, np.uint8)[head:].reshape(-1, BLOCK)
        vector, cost, borders = 0, 0, []
        for block in (turns @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1))[::-1].tolist():
            borders.append(vector)
            cost += int(self.cost[vector, block])
            vector = int(self.then[vector, block])
        borders.append(vector)
        for symbol in reversed(symbols[:head]):
            cost += int(self.step[vector, symbol, 1])
            vector = int(self.step[vector, symbol, 0])
        cost += self.vectors[vector][0]
        state, parts, start = 0, [], 0
        for end in range(head, len(symbols) + 1, BLOCK):
            edits, state = self.expand(borders.pop(), symbols[start:end], state)
            parts.append(edits)
            start = end
        parts.append("I" * (END[state] // COSTS["I"]))
        return cost, "".join(parts)


@functools.cache
def block_tables() -> BlockTables:
    """The tables of a Python worker, which serve many tasks."""
    return BlockTables()


def checked_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, code`` and ``role, text_key``, which order the turns of one number."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    last = F.substring(F.rtrim(text, F.lit(WHITE)), -1, 1)
    rows = turns.select("conv_id", "turn", role.alias("role"), F.md5(text).alias("text_key"), last.alias("last"))
    # a text that repeats a lot is counted by one task, but row by row
    same = Window.partitionBy("conv_id", "role", "text_key").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.withColumn("copy", F.row_number().over(same))
    fault = (F.when(F.col("last") == "", FAULTS.index("blank")).when(F.col("copy") > 1, FAULTS.index("duplicate"))
             .when(~F.col("last").isin(".", "!", "?"), FAULTS.index("truncated")).otherwise(0))
    initial = F.substring("role", 1, 1)
    number = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return rows.select("conv_id", "turn", "role", "text_key", "copy", (fault * 4 + number).cast("byte").alias("code"))


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Each conversation of a batch with its rows there; it can go on in the next batch."""
    runs = pc.run_end_encode(batch["conv_id"])
    start = 0
    for conv_id, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
        yield conv_id, batch.slice(start, end - start)
        start = end


class _Conversation:
    """What is held of a conversation while its turns stream through."""

    def __init__(self, conv_id: object):
        self.conv_id, self.codes, self.numbers, self.first, self.last = conv_id, bytearray(), 0, None, None

    def add(self, rows: pa.RecordBatch) -> None:
        self.codes += rows["code"].to_numpy().tobytes()
        numbers = pc.unique(rows["turn"].drop_null()).to_pylist()  # in order
        if numbers:
            self.numbers += len(numbers) - (numbers[0] == self.last)
            self.first = numbers[0] if self.first is None else self.first
            self.last = numbers[-1]

    def report(self) -> dict:
        cost, audit = block_tables().repair(bytes(self.codes).translate(SYMBOL))
        faults, roles = np.divmod(np.frombuffer(self.codes, np.uint8), 4)
        legal = np.isin(roles[:-1] * 4 + roles[1:], (0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1))  # su, ua, au
        count = np.bincount(faults, minlength=len(FAULTS)).tolist()
        return {"conv_id": self.conv_id, "gaps": self.last - self.first + 1 - self.numbers if self.numbers else 0,
                "blank": count[2], "duplicate": count[3], "truncated": count[1],
                "illegal": int((~legal).sum()), "cost": cost, "audit": audit}


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation its missing turn numbers (``gaps``), faults, ``illegal`` neighbours and least ``cost``.

    ``audit`` holds the initials of the edits (keep, role, delete, insert) in order.
    """
    rows = (checked_turns(turns).repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text_key", "copy").select("conv_id", "turn", "code"))
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPORT}"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            done = []
            for conv_id, rows in _runs(batch):
                if held is None or held.conv_id != conv_id:
                    if held is not None:
                        done.append(held.report())
                    held = _Conversation(conv_id)
                held.add(rows)
            if done:
                yield pa.RecordBatch.from_pylist(done, report_schema)
        if held is not None:
            yield pa.RecordBatch.from_pylist([held.report()], report_schema)

    report_schema = _arrow_schema(schema)
    return rows.mapInArrow(read, schema)


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """``conv_id, place, edit, role, text`` of the turns that the edits of ``report`` leave or insert.

    A conversation's turns come one after the other, in one partition.
    """
    turns.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", role.alias("role"),
                        F.md5(text).alias("text_key"), text.alias("text"))
    # a conversation's edits come before its turns
    edits = report.select("conv_id", "audit", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns[2:]])
    both = (rows.union(edits).withColumn("is_turn", F.col("audit").isNull()).repartition("conv_id")
            .sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text_key")
            .select("conv_id", "audit", "role", "text"))
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, edit string, role string, text string"
    made_schema = _arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, audit, at, place, state = None, "", 0, 0, 0
        for batch in batches:
            made = []

            def insert() -> None:
                nonlocal at, place, state
                while audit[at:at + 1] == "I":
                    made.append((conv_id, place, "I", NEXT_ROLE[state], ""))
                    at, place, state = at + 1, place + 1, NEXT[state]

            for conv_id, new_audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if new_audit is not None:
                    audit, at, place, state = new_audit, 0, 0, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        role = NEXT_ROLE[state] if edit == "R" else role
                        made.append((conv_id, place, edit, role, text))
                        place, state = place + 1, ALLOWED[state][ROLES.index(role[0])]
                insert()
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(zip(*made) if made else [()] * 5, made_schema)],
                schema=made_schema)

    return both.mapInArrow(apply, schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its ``role:text`` lines, for :func:`repaired_turns` as they come."""
    schema = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"
    made_schema = _arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, line = None, None
        for batch in batches:
            done = []
            for row_id, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 0:
                    if line is not None:
                        done.append({"conv_id": conv_id, "repaired_sha256": line.hexdigest()})
                    conv_id, line = row_id, hashlib.sha256()
                else:
                    line.update(b"\n")
                line.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist(done, made_schema)
        if line is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "repaired_sha256": line.hexdigest()}], made_schema)

    return repaired.mapInArrow(read, schema)


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """:func:`repair_report` with the digest of the repaired turns, for every ``conv_id`` of ``conversations``.

    A conversation without turns has nothing to report and the digest of an empty text.
    """
    report = stage(repair_report(turns), "repair-report")
    digests = conversation_digests(repaired_turns(turns, report))
    named = conversations.select("conv_id").distinct()
    empty = {name: 0 for name in report.columns if name not in ("conv_id", "audit")}
    for found in (report, digests):
        found = found.withColumnRenamed("conv_id", "_found")
        named = named.join(found, F.col("conv_id").eqNullSafe(F.col("_found")), "left").drop("_found")
    return named.fillna(empty | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
