"""What the jobs shuffle and store: large tables make these bytes the cost of a cycle."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelsync.functions.ids import id_bytes, id_text
from reelsync.operators import changes, feed, index_checks
from reelsync.plans import documents
from reelsync.sinks.staging import stage
from reelsync.sinks.store import Collection, now
from reelsync.sources import schemas
from reelsync.streaming import search_index
from tests.golden import golden_catalog

SINCE = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def cat(spark):
    """A catalog whose tables are all too large to be broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield golden_catalog(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffles(df) -> list[str]:
    """The columns of each shuffle, with their types."""
    def below(node):
        own = [node.schema().simpleString()] if node.nodeName() == "Exchange" else []
        return own + [s for i in range(node.children().size()) for s in below(node.children().apply(i))]

    return below(df._jdf.queryExecution().executedPlan().initialPlan())


def test_film_texts_are_shuffled_once(cat):
    ids = changes.changed_film_keys(cat, SINCE)
    assert sum("description" in s for s in shuffles(documents.build_movie_documents(cat, ids))) == 1


def test_ids_of_any_text_return_from_bytes(spark):
    ids = ["F0000000-0000-4000-8000-00000000000A", "Sixteen letters!", "", "\0" * 16, "é", None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select(id_bytes("id").alias("k"), id_text(id_bytes("id")).alias("id"))
    found = rows.collect()
    assert [r["id"] for r in found] == [i and i.lower() for i in ids]
    assert [r["id"] for r in found if r["k"] and len(r["k"]) == 16] == [ids[0].lower()]


def test_a_film_with_a_malformed_id_is_selected_and_built(spark, cat):
    # the film is made up for the test
    odd = spark.createDataFrame([("Sixteen letters!", "T", None, None, "movie", SINCE, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))],
                                schemas.FILM_WORK)
    cat = cat.with_tables(film_work=cat.film_work.union(odd))
    ids = changes.changed_film_keys(cat, dt.datetime(2029, 1, 1, tzinfo=dt.timezone.utc))
    assert [(r["id"], r["title"]) for r in documents.build_movie_documents(cat, ids).collect()] == [("sixteen letters!", "T")]


def test_changed_films_are_found_by_compact_ids(cat):
    found = shuffles(changes.changed_film_keys(cat, SINCE))
    assert found and not any("fid:string" in s or "pid:string" in s for s in found)


def test_changed_persons_are_found_by_compact_ids(cat):
    found = shuffles(changes.changed_person_keys(cat, SINCE))
    assert found and not any("fid:string" in s or "pid:string" in s for s in found)


def test_names_do_not_travel_with_credits(cat):
    found = shuffles(documents.build_person_documents(cat))
    assert found and not any("pid" in s and "fid" in s and "name" in s for s in found)


def test_records_touch_documents_by_compact_ids(spark, cat):
    records = spark.createDataFrame([], schemas.CHANGE_FEED)
    for affected in (feed.affected_film_keys, feed.affected_person_keys):
        found = shuffles(affected(cat, records.union(records)))
        assert not any("fid:string" in s or "pid:string" in s for s in found)


def test_stored_references_are_read_without_a_shuffle(spark):
    snapshot = spark.createDataFrame([("a", "{}")], "doc_id string, source string")
    assert "Exchange" not in search_index.stored_references(snapshot, snapshot)._jdf.queryExecution().executedPlan().toString()


def test_stored_contents_stay_where_they_are_while_repairs_are_found(spark, cat):
    snapshot = spark.createDataFrame([("a", "{}")], "doc_id string, source string")
    found = shuffles(index_checks.repairs(snapshot, documents.build_person_documents(cat), "persons"))
    assert any("stored:binary" in s for s in found) and not any("stored:string" in s for s in found)


def test_staged_tables_are_compressed(spark):
    assert all(".zstd." in path for path in stage(spark.range(9), "compressed").inputFiles())


def test_collections_are_compressed(spark, tmp_path):
    store = Collection(spark, str(tmp_path), "genres")
    row = spark.createDataFrame([("1", "n", None)], schemas.DOCUMENTS["genres"])
    store.write(row.withColumns({"errors": F.array().cast("array<string>"), "modified": F.lit(SINCE)}), "w", now())
    assert all(".zstd." in path for path in store.written("w").inputFiles())
