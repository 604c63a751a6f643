"""Every query with reference SQL equals DuckDB running that SQL over the same tables.

The SQL is written in another shape than the Spark plans (everything joined
first, then grouped in one step), so the comparisons also
check the plan rewrites: affected ids first, children aggregated separately.
Runs on the sf0.001 tables and on the odd tables (nulls, repeats, bad ids).
"""

from __future__ import annotations

import pytest

from reelsync.plans import delivery, documents, reports, selection, sync, sync_sql
from reelsync.sources import cursors
from reelsync.sources.query import extract_changed_genres
from reelsync.streaming import changes as streams
from tests.compare import assert_matches

CASES = [
    (documents.movie_documents, documents.MOVIE_DOCUMENTS_SQL),
    (documents.genre_documents, documents.GENRE_DOCUMENTS_SQL),
    (documents.person_documents, documents.PERSON_DOCUMENTS_SQL),
    (documents.compat_movies_build, documents.COMPAT_MOVIES_BUILD_SQL),
    (reports.film_credits, reports.FILM_CREDITS_SQL),
    (reports.film_genres, reports.FILM_GENRES_SQL),
    (reports.used_genres, reports.USED_GENRES_SQL),
    (reports.person_films, reports.PERSON_FILMS_SQL),
    (reports.people_by_role, reports.PEOPLE_BY_ROLE_SQL),
    (reports.names_by_role, reports.NAMES_BY_ROLE_SQL),
    (reports.genres_per_film, reports.GENRES_PER_FILM_SQL),
    (reports.roles_per_credit, reports.ROLES_PER_CREDIT_SQL),
    (reports.filmography, reports.FILMOGRAPHY_SQL),
    (selection.film_latest_change, selection.FILM_LATEST_CHANGE_SQL),
    (selection.credit_modified, selection.CREDIT_MODIFIED_SQL),
    (selection.compat_persons_sync, selection.COMPAT_PERSONS_SYNC_SQL),
    (selection.initial_load, selection.INITIAL_LOAD_SQL),
    (selection.changed_movies, selection.CHANGED_MOVIES_SQL),
    (selection.changed_genres, selection.CHANGED_GENRES_SQL),
    (selection.changed_persons, selection.CHANGED_PERSONS_SQL),
    (selection.changed_credits, selection.CHANGED_CREDITS_SQL),
    (selection.change_order, selection.CHANGE_ORDER_SQL),
    (selection.change_slices, selection.CHANGE_SLICES_SQL),
    (selection.high_water_mark, selection.HIGH_WATER_MARK_SQL),
    (selection.sync_report, selection.SYNC_REPORT_SQL),
    (selection.approx_affected_movies, selection.APPROX_AFFECTED_MOVIES_SQL),
    (cursors.saved_cursors, cursors.SAVED_CURSORS_SQL),
    (cursors.parse_timestamps, cursors.PARSE_TIMESTAMPS_SQL),
    (extract_changed_genres, selection.CHANGED_GENRE_DOCUMENTS_SQL),
    (delivery.format_timestamps, delivery.FORMAT_TIMESTAMPS_SQL),
    (delivery.normalize_ids, delivery.NORMALIZE_IDS_SQL),
    (delivery.coerce_rating, delivery.COERCE_RATING_SQL),
    (delivery.validate_movies, delivery.VALIDATE_MOVIES_SQL),
    (delivery.validate_genres, delivery.VALIDATE_GENRES_SQL),
    (delivery.validate_persons, delivery.VALIDATE_PERSONS_SQL),
    (delivery.stale_documents, delivery.STALE_DOCUMENTS_SQL),
    (delivery.person_stale_documents, delivery.PERSON_STALE_DOCUMENTS_SQL),
    (delivery.broken_references, delivery.BROKEN_REFERENCES_SQL),
    (reports.clean_credits, reports.CLEAN_CREDITS_SQL),
    (sync.load_movies_index, delivery.LOAD_MOVIES_INDEX_SQL),
    (sync.load_genres_index, delivery.LOAD_GENRES_INDEX_SQL),
    (sync.load_persons_index, delivery.LOAD_PERSONS_INDEX_SQL),
    (sync.rebuild_movies_index, delivery.LOAD_MOVIES_INDEX_SQL),
    (sync.resume_movies_backfill, delivery.LOAD_MOVIES_INDEX_SQL),
    (sync.sync_movies, delivery.SYNC_MOVIES_SQL),
    (sync.sync_genres, delivery.SYNC_GENRES_SQL),
    (sync.sync_persons, delivery.SYNC_PERSONS_SQL),
    (sync.lookback_sync_movies, delivery.LOOKBACK_SYNC_MOVIES_SQL),
    (sync.sync_in_windows, sync_sql.SYNC_IN_WINDOWS_SQL),
    (sync.sync_late_changes, sync_sql.SYNC_LATE_CHANGES_SQL),
    (sync.publish_all_collections, sync_sql.PUBLISH_ALL_COLLECTIONS_SQL),
    (streams.stream_movies_sync, streams.STREAM_MOVIES_SYNC_SQL),
    (streams.stream_persons_sync, streams.STREAM_PERSONS_SYNC_SQL),
    (streams.stream_genres_sync, streams.STREAM_GENRES_SYNC_SQL),
    (streams.stream_dedupe_changes, streams.STREAM_DEDUPE_CHANGES_SQL),
    (streams.stream_late_changes, streams.STREAM_LATE_CHANGES_SQL),
    (reports.latest_change_per_entity, reports.LATEST_CHANGE_PER_ENTITY_SQL),
    (reports.late_changes, reports.LATE_CHANGES_SQL),
    (reports.change_fanout, reports.CHANGE_FANOUT_SQL),
    (reports.ingest_catalog, reports.INGEST_CATALOG_SQL),
    (reports.orphan_links, reports.ORPHAN_LINKS_SQL),
    (reports.namesake_persons, reports.NAMESAKE_PERSONS_SQL),
    (reports.duplicate_credits, reports.DUPLICATE_CREDITS_SQL),
    (reports.hot_documents, reports.HOT_DOCUMENTS_SQL),
    (reports.dirty_roles, reports.DIRTY_ROLES_SQL),
    (reports.validation_summary, reports.VALIDATION_SUMMARY_SQL),
    (reports.sync_backlog, reports.SYNC_BACKLOG_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, tables_dir, query, sql):
    assert_matches(query(spark, tables_dir), tables_dir, sql)
