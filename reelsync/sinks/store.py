"""Keyed document collections, the record of sync cycles and quarantine, on plain Parquet.

A :class:`Collection` is one Parquet table with a partition per write. Spark's
dynamic partition overwrite makes a write that is repeated replace itself, and
writes that overlap never touch each other's files. Readers take, per id, the
valid document that was built last, so the order in which writes land does not
matter. A full build is written beside the others and becomes the new base of
its collection with one save, which can switch several collections at once.

What a deployment remembers besides (cursors, cycle reports, bases) is in
:class:`Ledger` tables, whose number of files does not grow.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelsync.functions.json import document_source
from reelsync.sinks.mapping import properties
from reelsync.sinks.staging import COMPRESSION
from reelsync.sources.schemas import DOCUMENTS

#: A write lands within this time after its documents were built.
SETTLED = dt.timedelta(days=1)
#: Names of full builds start with this; they show once they are published.
BASE = "base-"


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def read_or_none(spark: SparkSession, path: str, schema, partition: str = "") -> DataFrame | None:
    """The table at ``path``, or its one ``partition`` without a look at the others; None before anything is written there."""
    base, path = path, f"{path}/{partition}".rstrip("/")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    exists = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.schema(schema).option("basePath", base).parquet(path) if exists else None


class Ledger:
    """A small table to which one job at a time adds rows; a row replaces that with the same ``key``.

    Each save writes the newest ``keep`` rows to one of two folders in turn. So the number
    of files stays the same, and a save that fails leaves the one before it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, keep: int = 10_000):
        self.spark, self.path, self.schema, self.key, self.keep = spark, path, schema, key, keep
        self.stored = f"{schema}, saved_at timestamp, turn bigint, folder int"

    def _latest(self) -> tuple[int, int]:
        """The number of the last save and its folder."""
        both = read_or_none(self.spark, self.path, self.stored)
        last = None if both is None else both.agg(F.max(F.struct("turn", "folder")).alias("last")).first()["last"]
        return (last["turn"], last["folder"]) if last else (0, 1)

    def _rows(self, turn: int, folder: int) -> DataFrame:
        plain = f"{self.schema}, saved_at timestamp"
        if not turn:
            return self.spark.createDataFrame([], plain)
        return self.spark.read.schema(plain).parquet(f"{self.path}/folder={folder}")

    def rows(self) -> DataFrame:
        """The rows that are kept, with the time ``saved_at``."""
        return self._rows(*self._latest())

    def save(self, *rows: tuple) -> None:
        turn, folder = self._latest()
        new = self.spark.createDataFrame(list(rows), self.schema).withColumn("saved_at", F.lit(now()))
        old = self._rows(turn, folder).join(F.broadcast(new.select(self.key)), self.key, "left_anti").select(*new.columns)
        kept = old.union(new).orderBy(F.desc("saved_at")).limit(self.keep)
        (kept.withColumn("turn", F.lit(turn + 1)).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/folder={1 - folder}"))


class Collection:
    """One keyed collection (``movies``, ``genres`` or ``persons``) below ``root``.

    A write holds the document fields plus ``errors`` (the failing paths, empty for
    a valid document), ``modified``, and ``built``: when its tables were read.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType | None = None, key: str = "id"):
        self.spark, self.name, self.schema, self.key = spark, name, schema or DOCUMENTS[name], key
        self.stored = T.StructType([
            *self.schema.fields, T.StructField("errors", T.ArrayType(T.StringType())),
            T.StructField("modified", T.TimestampType()), T.StructField("built", T.TimestampType()),
            T.StructField("write", T.StringType())])
        self.path = f"{root}/collections/{name}"
        self.bases = published(spark, root)

    # ------------------------------------------------------------------ writes
    def write(self, checked: DataFrame, write: str, built: dt.datetime) -> None:
        """Write ``checked`` (document fields, ``errors``, ``modified``) as the partition ``write``.

        A partition of that name is replaced. Without rows nothing is written.
        """
        self._put(checked.withColumn("built", F.lit(built)), write)

    def _put(self, rows: DataFrame, write: str) -> None:
        (rows.withColumn("write", F.lit(write)).select(*self.stored.fieldNames())
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("write")
         .parquet(self.path, compression=COMPRESSION))

    def fold(self, settled: dt.timedelta = SETTLED) -> None:
        """Rewrite the live documents as a new base, so that reads need not merge old writes.

        Writes built in the last ``settled`` time stay beside it, those that have not landed yet included.
        """
        since, write = now() - settled, f"{BASE}{uuid.uuid4().hex}"
        self._put(self._newest(), write)
        self.bases.save((self.name, write, since, json.dumps(properties(self.schema))))

    # ------------------------------------------------------------------ reads
    def writes(self) -> list[str]:
        """The names of the live writes, from the folders: the base and what was built since."""
        rows = self._live()
        return [] if rows is None else sorted(r["write"] for r in rows.select("write").distinct().collect())

    def _live(self) -> DataFrame | None:
        """Every row of the live writes, valid or not."""
        rows = read_or_none(self.spark, self.path, self.stored)
        if rows is None:
            return None
        base = self.bases.rows().where(F.col("collection") == self.name).first()
        ordinary = ~F.col("write").startswith(BASE)
        if base is None:
            return rows.where(ordinary)
        return rows.where((F.col("write") == base["write"]) | (ordinary & (F.col("built") >= F.lit(base["since"]))))

    def _newest(self) -> DataFrame:
        """Per id the valid row that was built last."""
        rows = self._live()
        if rows is None:
            return self.spark.createDataFrame([], self.stored)
        newest = F.max_by(F.struct(*self.stored.fieldNames()), F.struct("built", "write"))
        return rows.where(F.size("errors") == 0).groupBy(self.key).agg(newest.alias("d")).select("d.*")

    def read(self) -> DataFrame:
        """The live documents."""
        return self._newest().select(*self.schema.fieldNames())

    def written(self, write: str, valid: bool = True) -> DataFrame:
        """The documents of one write; with ``valid=False`` every row, with its ``errors``."""
        rows = read_or_none(self.spark, self.path, self.stored, f"write={write}") if write else None
        rows = self.spark.createDataFrame([], self.stored) if rows is None else rows
        return rows.where(F.size("errors") == 0).select(*self.schema.fieldNames()) if valid else rows

    def verdicts(self) -> DataFrame:
        """Each id of the live writes, and whether any of its documents was ``valid``."""
        rows = self._live()
        rows = self.spark.createDataFrame([], self.stored) if rows is None else rows
        return rows.groupBy(self.key).agg(F.max(F.size("errors") == 0).alias("valid"))


def published(spark: SparkSession, root: str) -> Ledger:
    """The base of each collection: its ``write``, the time ``since`` when later writes count too, and its strict ``mapping``."""
    return Ledger(spark, f"{root}/published", "collection string, write string, since timestamp, mapping string", "collection")


QUARANTINE_SCHEMA = "collection string, id string, errors array<string>, document string, quarantined_at timestamp"


def quarantine(root: str, checked: DataFrame, collection: str) -> None:
    """Append the documents of ``checked`` that have ``errors`` to the side table, as JSON with their paths.

    A replayed cycle appends its documents again; :func:`read_quarantine` gives each once.
    """
    (checked.where(F.size("errors") > 0)
     .select(F.lit(collection).alias("collection"), "id", "errors",
             document_source(DOCUMENTS[collection].fieldNames()).alias("document"),
             F.current_timestamp().alias("quarantined_at"))
     .write.mode("append").parquet(f"{root}/quarantine", compression=COMPRESSION))


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The rejected documents, with the time at which each was first set aside."""
    found = read_or_none(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
    if found is None:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return found.groupBy("collection", "id", "errors", "document").agg(
        F.min("quarantined_at").alias("quarantined_at"))
