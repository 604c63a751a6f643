"""Bulk delivery of index actions to a search index, from the executors.

A Python data source (``format("bulk_index")``) whose writer posts each
partition's actions to ``<url>/_bulk`` in requests of at most ``batch_size``
actions and about ``MAX_BYTES`` bytes (NDJSON: an action line, then the
document; a deletion is its action line alone). Items that a busy index pushes back
are sent again, and only they, with exponential back-off; so are requests that found
no connection or a failing server. An item or request that the index refuses raises
at once, failing the task and so the write. Actions replace whole documents by id, so
a task that runs again does no harm.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.request

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

BATCH_SIZE = 10_000
#: A request is sent once it holds this much; search indexes refuse much larger ones.
MAX_BYTES = 10 << 20
RETRIES = 8
#: Answers of an index that is busy: too many requests, and not available.
BUSY = (429, 503)


class BulkRejected(RuntimeError):
    """The index rejected at least one item of a bulk request."""


class BulkCommit(WriterCommitMessage):
    def __init__(self, items: int, requests: int):
        self.items, self.requests = items, requests


def action_lines(index: str, doc_id: str, source: str | None) -> bytes:
    """The lines of one action; without a ``source`` it deletes the document."""
    action = json.dumps({"delete" if source is None else "index": {"_index": index, "_id": doc_id}}, ensure_ascii=False)
    return "".join(line + "\n" for line in (action, source) if line is not None).encode("utf-8")


class BulkIndexWriter(DataSourceWriter):
    def __init__(self, options: dict):
        self.url = options["url"].rstrip("/")
        self.batch_size = int(options.get("batch_size", BATCH_SIZE))
        self.retries = int(options.get("retries", RETRIES))

    def post(self, body: bytes) -> dict:
        request = urllib.request.Request(f"{self.url}/_bulk", data=body, method="POST",
                                         headers={"Content-Type": "application/x-ndjson"})
        with urllib.request.urlopen(request, timeout=60) as response:
            return json.loads(response.read())

    def _send(self, lines: list[bytes]) -> None:
        """Send actions until the index has taken each; ``lines`` holds the lines of one action per element."""
        for attempt in range(self.retries):
            if attempt:
                time.sleep(0.1 * 2 ** (attempt - 1))
            try:
                answer = self.post(b"".join(lines))
            except OSError as error:  # also refused and timed-out connections
                if isinstance(error, urllib.error.HTTPError) and error.code < 500 and error.code not in BUSY:
                    raise BulkRejected(f"request refused: {error}") from error
                problem = error
                continue
            results = [next(iter(item.items())) for item in answer["items"]]
            # a document to delete may be gone already
            rejected = [r for kind, r in results if r["status"] >= 300 and r["status"] not in BUSY
                        and (kind, r["status"]) != ("delete", 404)]
            if rejected:
                raise BulkRejected(f"{len(rejected)} of {len(lines)} items rejected, first: {rejected[0]}")
            lines = [line for line, (_, r) in zip(lines, results) if r["status"] in BUSY]
            if not lines:
                return
            problem = BulkRejected(f"{len(lines)} items pushed back {attempt + 1} times")
        raise problem

    def write(self, iterator) -> BulkCommit:
        lines, size, items, requests = [], 0, 0, 0
        for row in iterator:
            lines.append(action_lines(row["_index"], row["_id"], row["_source"]))
            size, items = size + len(lines[-1]), items + 1
            if len(lines) >= self.batch_size or size >= MAX_BYTES:
                self._send(lines)
                lines, size, requests = [], 0, requests + 1
        if lines:
            self._send(lines)
            requests += 1
        return BulkCommit(items, requests)


class BulkIndexSource(DataSource):
    """``df.write.format("bulk_index")``: deliver (_index, _id, _source) rows to a search index."""

    @classmethod
    def name(cls) -> str:
        return "bulk_index"

    def schema(self) -> str:
        return "_index string, _id string, _source string"

    def writer(self, schema, overwrite: bool) -> BulkIndexWriter:
        return BulkIndexWriter(self.options)


def deliver_bulk(actions: DataFrame, url: str, batch_size: int = BATCH_SIZE) -> None:
    """Send ``actions`` (_index, _id, _source) in bulk from every partition; raises on rejected items."""
    # ship the writer's code with the task, so Python workers need not have the package installed
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    actions.sparkSession.dataSource.register(BulkIndexSource)
    (actions.select("_index", "_id", "_source").write.format("bulk_index").mode("append")
     .option("batch_size", str(batch_size)).option("url", url).save())
