"""Reading the catalog tables with declared schemas.

A :class:`Catalog` reads each table lazily from ``<tables_dir>/<name>.parquet``
(or any other Spark file format), always with the declared schema from
:mod:`reelsync.sources.schemas`. Every catalog compares a table's own schema with the
declared one on its first read, so a missing column or a changed type fails the
job instead of silently turning into NULLs, also where a table was replaced
while a service runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelsync.sources import schemas


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is present with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


class Catalog:
    """The source tables of one catalog snapshot, read on first use.

    ``tables_dir`` holds one entry per table named ``<table>.<fmt>``.
    Tables can also be supplied directly as DataFrames (``overrides``), which is
    how a job runs on tables produced by another Spark job or a JDBC read. Who opens
    a catalog closes it after its last read, which runs ``on_close``.
    """

    def __init__(self, spark: SparkSession, tables_dir: str | None = None, fmt: str = "parquet",
                 overrides: dict[str, DataFrame] | None = None, on_close: Callable[[], None] = lambda: None):
        self.spark, self.close = spark, on_close
        self.tables_dir = tables_dir.rstrip("/") if tables_dir else None
        self.fmt = fmt
        self._tables: dict[str, DataFrame] = dict(overrides or {})

    def path(self, name: str) -> str:
        if self.tables_dir is None:
            raise KeyError(f"table {name} was not supplied and the catalog has no folder")
        return f"{self.tables_dir}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            declared = schemas.TABLES[name]
            path = self.path(name)
            check_schema(name, self.spark.read.format(self.fmt).load(path).schema, declared)
            self._tables[name] = self.spark.read.format(self.fmt).schema(declared).load(path)
        return self._tables[name]

    def open_tables(self) -> None:
        """List the files of all catalog tables now, so that a long job reads them as of one moment."""
        for name in schemas.CATALOG_TABLES:
            self.table(name)

    def with_tables(self, **tables: DataFrame) -> "Catalog":
        """A copy of this catalog with some tables replaced."""
        merged = dict(self._tables)
        merged.update(tables)
        return Catalog(self.spark, self.tables_dir, self.fmt, merged)

    @property
    def film_work(self) -> DataFrame:
        return self.table("film_work")

    @property
    def person(self) -> DataFrame:
        return self.table("person")

    @property
    def genre(self) -> DataFrame:
        return self.table("genre")

    @property
    def person_film_work(self) -> DataFrame:
        return self.table("person_film_work")

    @property
    def genre_film_work(self) -> DataFrame:
        return self.table("genre_film_work")

    @property
    def change_feed(self) -> DataFrame:
        return self.table("change_feed")

    @property
    def sync_cursor(self) -> DataFrame:
        return self.table("sync_cursor")

    @property
    def index_snapshot(self) -> DataFrame:
        return self.table("index_snapshot")

    @property
    def person_snapshot(self) -> DataFrame:
        return self.table("person_snapshot")
