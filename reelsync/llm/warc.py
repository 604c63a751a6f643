"""WARC archives as a PySpark data source.

``spark.read.format("warc").load(folder)`` plans one partition per group of files
of about ``partition_bytes``, takes over filters on header columns, reads each
record's headers first, and skips the payload of a record that no filter wants:
by a seek in plain files, by reading past it in compressed ones. With the option
``payload=false`` no payload is decoded at all.

Writing gives each task files of its own. An attempt that was lost or repeated
leaves files that nothing refers to: the commit lists the good ones in an index
file, and readers follow it. Folders are reached through Arrow's file systems
(local or mounted folders, S3, GCS, HDFS).

Columns: ``record_id, record_type, target_uri, refers_to, date, payload_digest``
(text), ``payload_bytes`` (long) and ``payload`` (binary). On writing, a null
header is left out and a null payload is empty; a ``revisit`` keeps its digest and
size as headers and has no payload of its own. Line breaks in a header value
become spaces. An empty folder reads as an empty table.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage)

from reelsync.llm.words import table
from reelsync.session import fresh_workspace

HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "date": "WARC-Date", "payload_digest": "WARC-Payload-Digest",
           "payload_bytes": "X-Payload-Length"}
SCHEMA = pa.schema([*((c, pa.int64() if c == "payload_bytes" else pa.string()) for c in HEADERS),
                    ("payload", pa.binary())])
INDEX = "_files.json"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if re.match(r"\w+:", path) else (fs.LocalFileSystem(), path)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{f.name} {dict(payload='binary', payload_bytes='bigint').get(f.name, 'string')}"
                         for f in SCHEMA)

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to: use mode('append')")
        return WarcWriter(self.options)


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    files: list[dict]


class WarcReader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]
        self.partition_bytes = int(options.get("partition_bytes", 128 << 20))
        self.payload = options.get("payload", "true").lower() == "true"
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes over comparisons of header columns with constants; returns the others."""
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)) and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def _wanted(self, record: dict) -> bool:
        for f in self.filters:
            value = record[f.attribute[0]]
            if value is None or isinstance(f, EqualTo) and value != f.value \
                    or isinstance(f, In) and value not in f.value \
                    or isinstance(f, StringStartsWith) and not value.startswith(f.value):
                return False
        return True

    def partitions(self) -> list[Files]:
        system, folder = _open(self.path)
        found = system.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        indexes = [f.path for f in found if f.base_name.endswith(INDEX)]
        if indexes:
            files = [(f"{folder}/{x['name']}", x["bytes"]) for path in sorted(indexes)
                     for x in json.loads(system.open_input_stream(path).read())]
        else:
            files = [(f.path, f.size) for f in found if re.search(r"\.warc(\.gz)?$", f.base_name)]
        groups, room = [Files([])], self.partition_bytes
        for path, size in files:
            if groups[-1].paths and size > room:
                groups.append(Files([]))
                room = self.partition_bytes
            groups[-1].paths.append(path)
            room -= size
        return groups

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = _open(self.path)
        rows, held = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as file:
                for record in self._records(gzip.GzipFile(fileobj=file) if path.endswith(".gz")
                                            else io.BufferedReader(file)):
                    rows.append(record)
                    held += len(record["payload"] or b"") + 500
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    def _records(self, file) -> Iterator[dict]:
        while True:
            line = file.readline()
            while line in (b"\r\n", b"\n"):
                line = file.readline()
            if not line:
                return
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no WARC record where one should start: {line[:40]!r}")
            headers = _headers(file)
            record = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
            for column in ("record_id", "refers_to"):
                record[column] = record[column] and record[column].strip("<>")
            length = int(headers["content-length"])
            size = record["payload_bytes"]
            record |= {"payload_bytes": int(size) if size else None, "payload": None}
            if not self._wanted(record) or not self.payload:
                file.seek(length, 1)
            else:
                block = file.read(length)
                if headers.get("content-type", "").startswith("application/http"):
                    block = block.partition(b"\r\n\r\n")[2]
                record["payload"] = None if record["record_type"] == "revisit" else block
            if self._wanted(record):
                yield record


def _headers(file) -> dict[str, str]:
    headers = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.lower()] = value.strip()
    return headers


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options):
        self.path = options["path"]
        self.file_bytes = int(options.get("file_bytes", 1 << 30))
        self.gzipped = options.get("compression", "none") == "gzip"

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        system, folder = _open(self.path)
        system.create_dir(folder)
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        files, out = [], None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc{'.gz' if self.gzipped else ''}"
                    out, size = system.open_output_stream(f"{folder}/{name}", compression=None), 0
                data = _record({"date": now} | {k: v for k, v in row.items() if v is not None})
                data = gzip.compress(data, 6) if self.gzipped else data
                out.write(data)
                size += len(data)
                if size >= self.file_bytes:
                    out.close()
                    files.append({"name": name, "bytes": size})
                    out = None
        if out is not None:
            out.close()
            files.append({"name": name, "bytes": size})
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = _open(self.path)
        system.create_dir(folder)
        with system.open_output_stream(f"{folder}/{uuid.uuid4().hex}{INDEX}") as out:
            out.write(json.dumps([f for m in messages if m for f in m.files]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Nothing to undo: files outside an index are not read."""


def _record(row: dict) -> bytes:
    payload = row.get("payload", b"")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if row.get("record_type") != "revisit":
        block += payload
        row = {"payload_bytes": len(payload),
               "payload_digest": f"sha256:{hashlib.sha256(payload).hexdigest()}"} | row
    lines = ["WARC/1.1"]
    for column, name in HEADERS.items():
        if row.get(column) is not None:
            value = re.sub(r"\s*[\r\n]\s*", " ", str(row[column]))
            lines.append(f"{name}: <{value}>" if column in ("record_id", "refers_to") else f"{name}: {value}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def read_archive(spark: SparkSession, path: str, **options) -> DataFrame:
    """The records below ``path``; turns on filter pushdown for Python sources in the session."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").options(**options).load(path)


def write_archive(records: DataFrame, path: str, **options) -> None:
    """Adds ``records`` to the archive at ``path``; columns it doesn't know are not written."""
    records.sparkSession.dataSource.register(WarcSource)
    (records.select(*[c for c in SCHEMA.names if c in records.columns])
     .write.format("warc").options(**options).mode("append").save(path))


def page_records(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Records of ``page_id, url, html``; of equal payloads, all but the first page's are revisits.

    Payloads of fewer than ``least_bytes`` are always written whole. Only digests
    found more than once are joined back, so a payload with a great many copies
    is one row on that side.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload"),
                          F.sha2(payload, 256).alias("_digest"))
    copied = (hashed.where(F.length("payload") >= least_bytes).groupBy("_digest")
              .agg(F.min("page_id").alias("_first"), F.count("*").alias("_copies"))
              .where("_copies > 1").drop("_copies"))
    revisit = F.col("_first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_first"))
    return hashed.join(copied, "_digest", "left").select(
        _page_urn("page_id").alias("record_id"), "target_uri",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, _page_urn("_first")).alias("refers_to"),
        F.concat(F.lit("sha256:"), "_digest").alias("payload_digest"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"))


def _page_urn(column: str):
    return F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to a new archive and reads it back.

    Digest and size of a response come from the payload read; revisits are read
    by their headers alone.
    """
    pages = table(spark, tables_dir, "pages")
    path = fresh_workspace(spark, "pages-warc")
    write_archive(page_records(pages), path, compression="gzip")
    responses = (read_archive(spark, path).where("record_type = 'response'")
                 .withColumn("payload_bytes", F.length("payload").cast("long"))
                 .withColumn("payload_digest", F.sha2("payload", 256)))
    revisits = (read_archive(spark, path, payload="false").where("record_type = 'revisit'")
                .withColumn("payload_digest", F.regexp_replace("payload_digest", "^sha256:", "")))
    kind = pages.schema["page_id"].dataType

    def page(urn: str):
        return F.nullif(F.regexp_replace(urn, "^urn:page:", ""), F.lit("")).cast(kind)

    return responses.unionByName(revisits).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
