"""DuckDB reference SQL of the sync jobs that treat all three collections alike."""

from __future__ import annotations

from reelsync.plans.delivery import GENRE_ERRORS_SQL, MOVIE_ERRORS_SQL, PERSON_ERRORS_SQL
from reelsync.plans.oracle_sql import GENRE_DOCS, LATEST_CURSORS, MOVIE_DOCS, PARSED_CURSORS, PERSON_DOCS, with_views

# Every document as JSON, and every change time that can make it stale.
_ALL = f"""
docs AS (
  SELECT 'movies' AS index_name, 'movies_timestamp' AS state_key, id, modified, len({MOVIE_ERRORS_SQL}) = 0 AS valid,
         to_json({{'id': id, 'title': title, 'description': description, 'imdb_rating': imdb_rating, 'genre': genre,
                  'actors': actors, 'actors_names': actors_names, 'writers': writers, 'writers_names': writers_names,
                  'director': director}})::VARCHAR AS source FROM md
  UNION ALL SELECT 'genres', 'genres_timestamp', id, modified, len({GENRE_ERRORS_SQL}) = 0,
         to_json({{'id': id, 'name': name, 'description': description}})::VARCHAR FROM gd
  UNION ALL SELECT 'persons', 'persons_timestamp', id, modified, len({PERSON_ERRORS_SQL}) = 0,
         to_json({{'id': id, 'name': name, 'films': films}})::VARCHAR FROM pd),
causes AS (
  SELECT 'movies' AS index_name, f.id, 'film_work' AS entity, f.k AS cause, f.modified AS changed FROM f
  UNION ALL SELECT 'movies', f.id, 'person', p.k, p.modified FROM pfw JOIN p ON p.k = pid JOIN f ON f.k = fid
  UNION ALL SELECT 'movies', f.id, 'genre', g.k, g.modified FROM gfw JOIN g ON g.k = gid JOIN f ON f.k = fid
  UNION ALL SELECT 'genres', g.id, 'genre', g.k, g.modified FROM g
  UNION ALL SELECT 'persons', pid, 'person', p.k, p.modified FROM pfw JOIN p ON p.k = pid JOIN f ON f.k = fid
  UNION ALL SELECT 'persons', pid, 'film_work', f.k, f.modified FROM pfw JOIN p ON p.k = pid JOIN f ON f.k = fid)
"""

SYNC_IN_WINDOWS_SQL = with_views(MOVIE_DOCS, GENRE_DOCS, PERSON_DOCS, PARSED_CURSORS, LATEST_CURSORS, _ALL) + """,
times AS (SELECT index_name, state_key, id, valid, changed FROM docs JOIN causes USING (index_name, id) WHERE changed IS NOT NULL),
start AS (SELECT DISTINCT t.index_name, coalesce(c.cursor, TIMESTAMPTZ '0001-01-01 00:00:00+00') AS cursor
          FROM times t LEFT JOIN cursors c USING (state_key)),
one AS (SELECT index_name, id, valid, changed FROM times JOIN start USING (index_name)
        WHERE changed > cursor AND changed <= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
then_from AS (SELECT index_name, greatest(any_value(start.cursor), max(one.changed)) AS cursor
              FROM start LEFT JOIN one USING (index_name) GROUP BY index_name),
two AS (SELECT index_name, id, valid, changed FROM times JOIN then_from USING (index_name) WHERE changed > cursor),
cycles AS (SELECT 1 AS cycle, * FROM one UNION ALL SELECT 2, * FROM two)
SELECT DISTINCT cycle, index_name, id AS doc_id, cursor
FROM cycles JOIN (SELECT cycle, index_name, max(changed) AS cursor FROM cycles GROUP BY ALL) USING (cycle, index_name)
WHERE valid
"""

SYNC_LATE_CHANGES_SQL = with_views(MOVIE_DOCS, GENRE_DOCS, PERSON_DOCS, PARSED_CURSORS, _ALL) + """,
late AS (SELECT DISTINCT state_key, entity, lower(entity_id) AS cause FROM change_feed JOIN parsed
         ON instant >= modified AND saved_at < arrived)
SELECT DISTINCT index_name, id AS doc_id, source
FROM docs JOIN causes USING (index_name, id) JOIN late USING (state_key, entity, cause) WHERE valid
"""

PUBLISH_ALL_COLLECTIONS_SQL = with_views(MOVIE_DOCS, GENRE_DOCS, PERSON_DOCS, _ALL) + """,
chosen AS (FROM docs WHERE modified IS NOT NULL),
refs AS (
  SELECT 'movies' AS index_name, 'persons' AS target, unnest(json_extract_string(source, '$.actors[*].id')) AS id
  FROM chosen WHERE valid AND index_name = 'movies'
  UNION SELECT 'movies', 'persons', unnest(json_extract_string(source, '$.writers[*].id')) FROM chosen WHERE valid AND index_name = 'movies'
  UNION SELECT 'movies', 'genres', unnest(json_extract_string(source, '$.genre[*].id')) FROM chosen WHERE valid AND index_name = 'movies'
  UNION SELECT 'persons', 'movies', unnest(json_extract_string(source, '$.films[*].id')) FROM chosen WHERE valid AND index_name = 'persons'),
dangling AS (SELECT index_name, count(*) AS n FROM refs
             WHERE NOT EXISTS (FROM chosen c WHERE c.valid AND c.index_name = target AND c.id = refs.id) GROUP BY index_name)
SELECT names.index_name, count(*) FILTER (WHERE valid) AS documents, count(*) FILTER (WHERE NOT valid) AS quarantined,
       coalesce(any_value(n), 0) AS dangling, max(modified) AS cursor
FROM (VALUES ('movies'), ('genres'), ('persons')) names(index_name)
LEFT JOIN chosen USING (index_name) LEFT JOIN dangling USING (index_name) GROUP BY names.index_name
"""
