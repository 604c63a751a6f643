"""The ranges that a table is read in over JDBC."""

from __future__ import annotations

import re
import uuid

from reelsync.sources import jdbc


def test_predicates_are_disjoint_and_complete(spark):
    # made-up ids: valid, upper-case, malformed, empty and NULL
    ids = [("0" * 8 + "-0000-4000-8000-000000000001",), ("ffffffff-0000-4000-8000-000000000001",),
           ("ABCDEF00-0000-4000-8000-000000000001",), ("unknown",), ("",), (None,), ("~x",), ("5",)]
    df = spark.createDataFrame(ids, "id string")
    for depth in (1, 2):
        preds = jdbc.id_range_predicates("id", depth)
        assert len(preds) == 16 ** depth
        hits = [sum(df.where(pred.replace('"id"', "id")).count() for pred in preds)]
        assert hits == [len(ids)]  # every row in exactly one partition


def test_every_bound_is_a_uuid():
    for predicate in jdbc.id_range_predicates("id", 2):
        for bound in re.findall("'([^']*)'", predicate):
            assert str(uuid.UUID(bound)) == bound


class FakeConnection:
    """Notes what is asked of a database connection; no database is started."""

    def __init__(self):
        self.log = []

    def __getattr__(self, name):
        def call(*args):
            self.log.append((name, *args))
            return "00000003-0000001B-1" if name == "getString" else self
        return call


def test_readers_adopt_the_exported_snapshot():
    connection = FakeConnection()
    with jdbc.exported_snapshot(connection) as snapshot:
        assert connection.log[0] == ("setAutoCommit", False)
        assert ("executeQuery", "SELECT pg_export_snapshot()") in connection.log and ("close",) not in connection.log
        assert jdbc.read_options({"user": "reader"}, 500, snapshot) == {
            "fetchsize": "500", "user": "reader", "sessionInitStatement":
            "SET TRANSACTION ISOLATION LEVEL REPEATABLE READ; SET TRANSACTION SNAPSHOT '00000003-0000001B-1'"}
    assert connection.log[-1] == ("close",)
    assert "sessionInitStatement" not in jdbc.read_options(None, 500, None)
