"""Batch sync jobs: initial loads, incremental cycles, rebuilds and backfills.

One cycle of a collection is: read its saved cursor and the latest change time of the
source, select the documents that a change between the two makes stale, rebuild each
whole from the current tables, validate, write the valid ones keyed by id
(quarantining the rest), and only then save the new cursor.

The window has two ends because the source is in use: a change that arrives after the
selection may already show in a document that is built, but other documents that it
touches were not selected. The saved cursor therefore never passes the upper end, and
the next cycle finds such a change. Writing before saving means that a crash can replay
a cycle; keyed replacement makes the replay harmless.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools
import json
import logging
import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelsync.functions.timestamps import from_micros
from reelsync.operators import changes, feed, index_checks, ordering
from reelsync.operators.validate import with_errors
from reelsync.plans import selection
from reelsync.session import fresh_workspace
from reelsync.sinks.actions import to_actions
from reelsync.sinks.mapping import properties
from reelsync.sinks.staging import staged
from reelsync.sinks.store import BASE, Collection, Ledger, now, published, quarantine
from reelsync.sources.catalog import Catalog
from reelsync.sources.cursors import cursor_values, parse_cursor_history
from reelsync.sources.schemas import DOCUMENTS, STATE_KEYS

log = logging.getLogger(__name__)

LOOKBACK_DAY = dt.timedelta(hours=24)


class InvalidDocuments(ValueError):
    """Raised by ``on_invalid='fail'`` when a cycle selects invalid documents."""


@dataclasses.dataclass
class CycleReport:
    collection: str
    state_key: str
    cursor_before: dt.datetime | None
    cursor_after: dt.datetime | None
    selected: int = 0
    written: int = 0
    quarantined: int = 0
    write: str | None = None
    error: str | None = None


CYCLES = ("cycle string, collection string, state_key string, cursor_before timestamp, cursor_after timestamp, "
          "selected bigint, written bigint, quarantined bigint")


class Target:
    """The collections, saved cycles and quarantine of one deployment, below ``root``.

    The cursor of a collection is that of its last cycle. ``seed_cursors`` is the history
    of an earlier service, which counts until the first cycle. ``index`` also sends each
    cycle's documents to a search index: it takes the index actions (see
    :func:`reelsync.sinks.bulk.deliver_bulk`) and raises if the index does not accept them all.
    """

    def __init__(self, spark: SparkSession, root: str, seed_cursors: DataFrame | None = None,
                 index: Callable[[DataFrame], None] | None = None):
        self.spark, self.root, self.index, self.seed_cursors = spark, root, index, seed_cursors

    def collection(self, name: str) -> Collection:
        return Collection(self.spark, self.root, name)

    def _cycles(self, name: str) -> Ledger:
        return Ledger(self.spark, f"{self.root}/cycles/{name}", CYCLES, "cycle")

    def cycles(self) -> DataFrame:
        """One row per collection and cycle: its cursors, counts and the time ``saved_at``."""
        return functools.reduce(DataFrame.union, [self._cycles(name).rows() for name in DOCUMENTS])

    def save(self, report: CycleReport) -> None:
        """Record a cycle, and with it the collection's cursor."""
        self._cycles(report.collection).save(
            (uuid.uuid4().hex, report.collection, report.state_key, report.cursor_before, report.cursor_after,
             report.selected, report.written, report.quarantined))

    def cursor(self, name: str) -> dt.datetime | None:
        last = self._cycles(name).rows().orderBy(F.desc("saved_at")).select(F.unix_micros("cursor_after").alias("at")).first()
        return from_micros(last["at"]) if last else cursor_values(self.seed_cursors)[STATE_KEYS[name]]


def deliver(target: Target, collection: str, docs: DataFrame, on_invalid: str = "quarantine",
            write: str | None = None) -> tuple[CycleReport, dt.datetime | None]:
    """Validate ``docs`` (with ``modified``) and write them; the counts and their latest change time.

    The counts are observed during the write, so the documents are built once. Where the
    write may yet be refused, by a search index or because of invalid documents, they are
    staged first, and nothing shows until they pass. A ``write`` that is repeated replaces itself.
    """
    write, built = write or uuid.uuid4().hex, now()
    store, observed = target.collection(collection), Observation(f"{collection}-cycle")
    checked = with_errors(docs, collection).observe(
        observed, F.count(F.lit(1)).alias("n"), F.count(F.when(F.size("errors") > 0, 1)).alias("bad"),
        F.max(F.unix_micros("modified")).alias("top"))
    if target.index or on_invalid == "fail":
        with staged(checked, f"{collection}-checked", target.root) as rows:
            if observed.get["bad"] and on_invalid == "fail":
                raise InvalidDocuments(f"{observed.get['bad']} invalid {collection} documents; nothing written")
            if target.index and observed.get["n"]:
                target.index(to_actions(rows.where(F.size("errors") == 0), collection))
            store.write(rows, write, built)
    else:
        store.write(checked, write, built)
    stats = observed.get
    if stats["bad"]:
        quarantine(target.root, store.written(write, valid=False), collection)
    report = CycleReport(collection, STATE_KEYS[collection], None, None, stats["n"], stats["n"] - stats["bad"],
                         stats["bad"], write if stats["n"] else None)
    log.info("%s: selected %d, wrote %d, quarantined %d", collection, report.selected, report.written, report.quarantined)
    return report, from_micros(stats["top"])


def _save(target: Target, report: CycleReport, since: dt.datetime | None, *reached: dt.datetime | None) -> CycleReport:
    """Save the cycle; its cursor is the earliest time ``reached``, never before ``since``."""
    top = min((t for t in reached if t is not None), default=None)
    report.cursor_before = since
    report.cursor_after = max((t for t in (since, top) if t is not None), default=None)
    target.save(report)
    return report


def run_cycle(cat: Catalog, target: Target, collection: str, lookback: dt.timedelta | None = None,
              on_invalid: str = "quarantine", until: dt.datetime | None = None, links: bool = False) -> CycleReport:
    """One incremental cycle of ``collection`` from its saved cursor.

    ``until`` closes the cycle at an earlier time than the latest change. With ``links``,
    a new credit or genre link counts as a change, which moves no change time of its own.
    """
    since = target.cursor(collection)
    nothing = CycleReport(collection, STATE_KEYS[collection], since, since)
    known = changes.latest_change(cat, collection, links)
    if known is None or (since is not None and known <= since and not lookback):
        return _save(target, nothing, since, since)
    if since is None and until is None:
        report, top = deliver(target, collection, selection.selected_documents(cat, collection, None), on_invalid)
        return _save(target, report, None, known if links else top, known)
    changed = selection.changed_keys(cat, collection, since, lookback, known if until is None else min(known, until), links)
    with staged(changed, f"{collection}-keys", target.root) as keys:
        top = from_micros(keys.agg(F.max(F.unix_micros("changed"))).first()[0])
        if top is None:  # nothing changed: no build, no write, the cursor stays
            return _save(target, nothing, since, since)
        report, _ = deliver(target, collection, selection.build_documents(cat, collection, keys), on_invalid)
        return _save(target, report, since, top)


def publish(cat: Catalog, target: Target, collections: Iterable[str] = tuple(DOCUMENTS),
            on_invalid: str = "quarantine") -> list[CycleReport]:
    """Build every document with a change time anew and replace the collections with the result, all at once.

    Cycles that overlap with the build keep what they write: it counts if it was built later.
    """
    cat.open_tables()
    built = []
    for collection in collections:
        since, known = now(), changes.latest_change(cat, collection)
        docs = selection.build_documents(cat, collection).where(F.col("modified").isNotNull())
        write = f"{BASE}{uuid.uuid4().hex}"
        report, top = deliver(target, collection, docs, on_invalid, write)
        built.append((report, (collection, write, since, json.dumps(properties(DOCUMENTS[collection]))), top, known))
    published(target.spark, target.root).save(*[base for _, base, _, _ in built])
    return [_save(target, report, None, top, known) for report, _, top, known in built]


def rebuild(cat: Catalog, target: Target, collection: str, on_invalid: str = "quarantine") -> CycleReport:
    """:func:`publish` for one collection."""
    return publish(cat, target, [collection], on_invalid)[0]


def backfill(cat: Catalog, target: Target, collection: str = "movies",
             slice_size: int = selection.SLICE_SIZE, max_slices: int | None = None,
             on_invalid: str = "quarantine") -> list[CycleReport]:
    """Deliver everything after the saved cursor in committed slices, oldest first.

    Slices are cut once per run (ties never split); each slice is written and
    only then its cursor saved, so a restart resumes after the last committed
    slice. ``max_slices`` stops early, as an interrupted run would.
    """
    since, known = target.cursor(collection), changes.latest_change(cat, collection)
    docs = selection.selected_documents(cat, collection, since)
    in_order = docs.repartitionByRange("modified", "id").sortWithinPartitions("modified")
    reports = []
    with staged(in_order, f"{collection}-backfill", target.root) as docs:
        at = F.unix_micros("modified")
        files = docs.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.min(at).alias("first"), F.max(at).alias("last")).collect()
        for part in ordering.slice_ranges(docs, "modified", slice_size).toLocalIterator():
            if max_slices is not None and len(reports) >= max_slices:
                break
            first, last = (F.timestamp_micros(F.lit(part[end])) for end in ("first", "last"))
            # files are in order of time, so a slice opens only the few that hold it
            own = [f["path"] for f in files if f["first"] <= part["last"] and f["last"] >= part["first"]]
            rows = cat.spark.read.schema(docs.schema).parquet(*own).where(F.col("modified").between(first, last))
            report, top = deliver(target, collection, rows, on_invalid)
            reports.append(_save(target, report, since, top, known))
            since = report.cursor_after
    return reports


def deliver_keys(cat: Catalog, target: Target, keys: dict[str, DataFrame], on_invalid: str = "quarantine") -> list[CycleReport]:
    """Rebuild and deliver the documents with these keys of each collection; the cursors stay as they are."""
    reports = []
    for collection, chosen in keys.items():
        with staged(chosen, f"{collection}-keys", target.root) as chosen:
            reports.append(deliver(target, collection, selection.build_documents(cat, collection, chosen), on_invalid)[0])
    return reports


def deliver_new_links(cat: Catalog, target: Target, on_invalid: str = "quarantine") -> list[CycleReport]:
    """Deliver the documents that gained a credit or genre link after their collection's cursor.

    A new link moves no change time, so cycles without ``links`` miss it. The cursors stay as they are.
    """
    return deliver_keys(cat, target, {c: changes.newly_linked_keys(cat, c, target.cursor(c)) for c in DOCUMENTS}, on_invalid)


def deliver_late_changes(cat: Catalog, target: Target, records: DataFrame, history: DataFrame,
                         on_invalid: str = "quarantine") -> list[CycleReport]:
    """Deliver what change ``records`` touch that arrived after a cursor of ``history`` had passed their time.

    No later cycle selects these documents. The cursors stay as they are.
    """
    late = {c: feed.passed_by_cursor(records, parse_cursor_history(history.where(F.col("state_key") == key)))
            for c, key in STATE_KEYS.items()}
    return deliver_keys(cat, target, {c: feed.AFFECTED[c](cat, rows) for c, rows in late.items()}, on_invalid)


def sync_all(cat: Catalog | Callable[[], Catalog], target: Target, on_invalid: str = "quarantine",
             retries: int = 1, backoff: float = 0.1, sleep: Callable = time.sleep, links: bool = False) -> list[CycleReport]:
    """One cycle of each collection, side by side; a failure in one does not hold back the others.

    ``cat`` may open the catalog anew for each attempt. A failed cycle is tried
    ``retries`` times with exponential back-off, except for invalid documents,
    which another attempt would find again. One that stays down reports its ``error``.
    """
    def sync_one(collection: str) -> CycleReport:
        error = None
        for attempt in range(retries):
            if attempt:
                sleep(backoff * 2 ** (attempt - 1))
            try:
                if not callable(cat):
                    return run_cycle(cat, target, collection, on_invalid=on_invalid, links=links)
                with closing(cat()) as opened:
                    return run_cycle(opened, target, collection, on_invalid=on_invalid, links=links)
            except InvalidDocuments as err:
                error = err
                break
            except Exception as err:  # the source, the state or the store may come back
                log.warning("%s cycle failed (%d of %d): %s", collection, attempt + 1, retries, err)
                error = err
        log.error("%s cycle given up: %s", collection, error)
        return CycleReport(collection, STATE_KEYS[collection], None, None, error=str(error))

    with ThreadPoolExecutor(3) as pool:
        return list(pool.map(sync_one, ("movies", "genres", "persons")))


def run_forever(catalog_factory: Callable[[], Catalog], target: Target, interval: float = 30.0,
                max_cycles: int | None = None, retries: int = 8, backoff: float = 0.1,
                sleep: Callable = time.sleep, fold_after: int = 2880, links: bool = False) -> list[list[CycleReport]]:
    """Run :func:`sync_all` every ``interval`` seconds, with ``retries`` for each collection.

    Every ``fold_after`` cycles (a day's), old writes are folded into one. Each cycle leaves
    a row in :meth:`Target.cycles`.

    ``catalog_factory()`` opens the source for each attempt (a fresh listing or
    connection). ``max_cycles=None`` never returns; only a bounded run keeps and
    returns its reports.
    """
    history, cycle = [], 0
    while max_cycles is None or cycle < max_cycles:
        if cycle:
            sleep(interval)
        reports = sync_all(catalog_factory, target, retries=retries, backoff=backoff, sleep=sleep, links=links)
        cycle += 1
        if cycle % fold_after == 0:
            for store in map(target.collection, DOCUMENTS):
                store.fold()
        if max_cycles is not None:
            history.append(reports)
    return history


REPORT_SCHEMA = ("cycle int, state_key string, cursor_before timestamp, cursor_after timestamp, "
                 "written bigint, quarantined bigint")


def reports_frame(spark: SparkSession, cycles: list[list[CycleReport]]) -> DataFrame:
    rows = [(i, r.state_key, r.cursor_before, r.cursor_after, r.written, r.quarantined)
            for i, reports in enumerate(cycles) for r in reports]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


# --------------------------------------------------------------------------- queries

def _target(spark: SparkSession, cat: Catalog, label: str, seeded: bool = True) -> Target:
    return Target(spark, fresh_workspace(spark, label), cat.sync_cursor if seeded else None)


def _written(target: Target, collection: str, report: CycleReport) -> DataFrame:
    return target.collection(collection).written(report.write or "")


def _load(spark: SparkSession, tables_dir: str, collection: str) -> DataFrame:
    cat = Catalog(spark, tables_dir)
    target = _target(spark, cat, f"load-{collection}", seeded=False)
    return _written(target, collection, run_cycle(cat, target, collection))


def load_movies_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First full load of the movies collection; returns the written documents."""
    return _load(spark, tables_dir, "movies")


def load_genres_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First full load of the genres collection; returns the written documents."""
    return _load(spark, tables_dir, "genres")


def load_persons_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First full load of the persons collection; returns the written documents."""
    return _load(spark, tables_dir, "persons")


def _sync(spark: SparkSession, tables_dir: str, collection: str, lookback=None) -> DataFrame:
    cat = Catalog(spark, tables_dir)
    target = _target(spark, cat, f"sync-{collection}")
    return _written(target, collection, run_cycle(cat, target, collection, lookback))


def sync_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incremental movies cycle from the saved cursor; returns the written documents."""
    return _sync(spark, tables_dir, "movies")


def sync_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incremental genres cycle from the saved cursor; returns the written documents."""
    return _sync(spark, tables_dir, "genres")


def sync_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incremental persons cycle from the saved cursor; returns the written documents."""
    return _sync(spark, tables_dir, "persons")


def lookback_sync_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A movies cycle that re-selects changes up to 24 hours before the cursor."""
    return _sync(spark, tables_dir, "movies", lookback=LOOKBACK_DAY)


def rebuild_movies_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the movies collection into a fresh generation; returns the new collection."""
    cat = Catalog(spark, tables_dir)
    target = _target(spark, cat, "rebuild-movies", seeded=False)
    rebuild(cat, target, "movies")
    return target.collection("movies").read()


def resume_movies_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill movies in committed 10,000-document slices until nothing is left."""
    cat = Catalog(spark, tables_dir)
    target = _target(spark, cat, "backfill-movies", seeded=False)
    while backfill(cat, target, "movies"):
        pass
    return target.collection("movies").read()


def sync_all_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cycle of each collection from its saved cursor, with cursors and counts."""
    cat = Catalog(spark, tables_dir)
    target = _target(spark, cat, "sync-all")
    return reports_frame(spark, [sync_all(cat, target)]).drop("cycle")


def _written_actions(target: Target, reports: Iterable[CycleReport]) -> DataFrame:
    """``index_name, doc_id, source`` of the documents that these cycles wrote."""
    parts = [to_actions(_written(target, r.collection, r), r.collection) for r in reports]
    return functools.reduce(DataFrame.union, parts).toDF("index_name", "doc_id", "source")


def sync_new_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents delivered for credits and genre links added after the saved cursors, as JSON."""
    cat = Catalog(spark, tables_dir)
    target = _target(spark, cat, "new-links")
    return _written_actions(target, deliver_new_links(cat, target))


def sync_late_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents delivered for changes that reached the feed behind a saved cursor, as JSON."""
    cat = Catalog(spark, tables_dir)
    target = _target(spark, cat, "late-changes")
    return _written_actions(target, deliver_late_changes(cat, target, cat.change_feed, cat.sync_cursor))


WINDOW_END = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def sync_in_windows(spark: SparkSession, tables_dir: str, end: dt.datetime = WINDOW_END) -> DataFrame:
    """Two cycles of each collection, the first closed at ``end``: what each wrote and the cursor it saved."""
    cat = Catalog(spark, tables_dir)
    target = _target(spark, cat, "windows")
    parts = []
    for cycle, until in ((1, end), (2, None)):
        for collection in DOCUMENTS:
            report = run_cycle(cat, target, collection, until=until)
            parts.append(_written(target, collection, report).select(
                F.lit(cycle).alias("cycle"), F.lit(collection).alias("index_name"), F.col("id").alias("doc_id"),
                F.lit(report.cursor_after).cast("timestamp").alias("cursor")))
    return functools.reduce(DataFrame.union, parts)


def publish_all_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three collections built anew and published together, with counts and references that lead nowhere."""
    cat = Catalog(spark, tables_dir)
    target = _target(spark, cat, "publish", seeded=False)
    reports = publish(cat, target)
    written = {r.collection: _written(target, r.collection, r) for r in reports}
    dangling = index_checks.dangling_references(written)
    counts = spark.createDataFrame([(r.collection, r.written, r.quarantined, r.cursor_after) for r in reports],
                                   "index_name string, documents bigint, quarantined bigint, cursor timestamp")
    return counts.join(dangling, "index_name", "left").select(
        "index_name", "documents", "quarantined", F.coalesce("dangling", F.lit(0)).cast("long").alias("dangling"), "cursor")


def continuous_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service loop, run for two cycles back to back: the second finds nothing new."""
    cat = Catalog(spark, tables_dir)
    target = _target(spark, cat, "continuous")
    cycles = run_forever(lambda: Catalog(spark, tables_dir), target, interval=0.0, max_cycles=2)
    return reports_frame(spark, cycles)
