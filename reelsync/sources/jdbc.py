"""Reading the catalog from a relational database over JDBC.

Each table is read in parallel partitions cut on its first id column, one range
per leading character of a UUID. Every bound is a whole UUID, which a ``uuid``
column can be compared with; the first range is open below and takes NULLs, the
last is open above, so the partitions are disjoint and together cover every row. Filters applied afterwards (the
cursor's ``modified > ...``) are pushed into each partition's SQL.

Every partition has a connection of its own, and others keep writing meanwhile. With a
snapshot, one transaction exports its view of the database and all readers adopt it, so
five tables are read as of one moment.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.sources import schemas
from reelsync.sources.catalog import Catalog

# Hex digits in byte order; ids start with one of them.
HEX = "0123456789abcdef"

# The column each table is partitioned on.
PARTITION_COLUMNS = {"film_work": "id", "person": "id", "genre": "id",
                     "person_film_work": "film_work_id", "genre_film_work": "film_work_id",
                     "change_feed": "entity_id", "sync_cursor": "state_key", "index_snapshot": "doc_id",
                     "person_snapshot": "doc_id"}


def range_bounds(depth: int = 1) -> list[str]:
    """The UUIDs between the 16 ** depth ranges, in order."""
    prefixes = [""]
    for _ in range(depth):
        prefixes = [p + h for p in prefixes for h in HEX]
    return [f"{p:0<8}-0000-0000-0000-000000000000" for p in prefixes[1:]]


def id_range_predicates(column: str, depth: int = 1) -> list[str]:
    """WHERE clauses splitting a table into 16 ** depth disjoint partitions covering all rows."""
    q = f'"{column}"'
    bounds = range_bounds(depth)
    return [f"{q} IS NULL OR {q} < '{bounds[0]}'",
            *(f"{q} >= '{low}' AND {q} < '{high}'" for low, high in zip(bounds, bounds[1:])),
            f"{q} >= '{bounds[-1]}'"]


def snapshot_statement(snapshot: str) -> str:
    """What a reader's connection runs first to see the database as the exported ``snapshot`` does."""
    quoted = snapshot.replace("'", "''")
    return f"SET TRANSACTION ISOLATION LEVEL REPEATABLE READ; SET TRANSACTION SNAPSHOT '{quoted}'"


def connect(spark: SparkSession, url: str, properties: dict[str, str]):
    """A JDBC connection of the Spark driver."""
    login = spark._jvm.java.util.Properties()
    for name, value in properties.items():
        login.setProperty(name, value)
    return spark._jvm.java.sql.DriverManager.getConnection(url, login)


@contextmanager
def exported_snapshot(connection) -> Iterator[str]:
    """The name of a snapshot that other connections can adopt while this transaction is open."""
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        statement.execute("SET TRANSACTION ISOLATION LEVEL REPEATABLE READ, READ ONLY")
        rows = statement.executeQuery("SELECT pg_export_snapshot()")
        rows.next()
        yield rows.getString(1)
    finally:
        connection.close()


def read_table(spark: SparkSession, url: str, table: str, db_schema: str | None = None,
               properties: dict[str, str] | None = None, fetchsize: int = 10_000, depth: int = 1,
               snapshot: str | None = None) -> DataFrame:
    """One catalog table over JDBC, in id-range partitions, cast to its declared schema."""
    name = f"{db_schema}.{table}" if db_schema else table
    df = spark.read.jdbc(url, name, predicates=id_range_predicates(PARTITION_COLUMNS[table], depth),
                         properties=read_options(properties, fetchsize, snapshot))
    declared = schemas.TABLES[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def read_options(properties: dict[str, str] | None, fetchsize: int, snapshot: str | None) -> dict[str, str]:
    """The reader's options. Rows are fetched in parts only inside a transaction, which the snapshot needs as well."""
    adopt = {"sessionInitStatement": snapshot_statement(snapshot)} if snapshot else {}
    return {"fetchsize": str(fetchsize), **adopt, **(properties or {})}


def read_catalog(spark: SparkSession, url: str, db_schema: str | None = "content",
                 properties: dict[str, str] | None = None, tables=schemas.CATALOG_TABLES,
                 fetchsize: int = 10_000, depth: int = 1, one_moment: bool = False) -> Catalog:
    """A :class:`Catalog` whose tables come from the database at ``url``.

    ``depth=2`` reads each table in 256 partitions instead of 16, for large tables.
    With ``one_moment`` (PostgreSQL) all tables are read as of now, until the catalog is closed.
    """
    held = ExitStack()
    snapshot = held.enter_context(exported_snapshot(connect(spark, url, properties or {}))) if one_moment else None
    return Catalog(spark, overrides={t: read_table(spark, url, t, db_schema, properties, fetchsize, depth, snapshot)
                                     for t in tables}, on_close=held.close)
