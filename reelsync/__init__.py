"""reelsync: nested, search-ready documents built from a relational film catalog.

The package turns five relational tables (films, persons, genres and the two
many-to-many link tables between them) into three kinds of nested documents
(movies, genres, persons), finds the documents a change affects, validates them
against strict schemas and upserts them into keyed collections or bulk
search-index exports, as resumable batch jobs or as Structured Streaming
queries.

Layout:

* ``sources``    - declared schemas, the catalog reader, saved cursors, JDBC.
* ``functions``  - column expressions: ids, timestamps, change times, JSON.
* ``operators``  - DataFrame -> DataFrame building blocks (nesting, change
                   selection, ordering, validation, index checks, data quality).
* ``plans``      - the document builders and the batch sync jobs.
* ``sinks``      - keyed collections, cursor state, bulk index actions.
* ``streaming``  - change-feed driven syncs and feed hygiene as streams.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
