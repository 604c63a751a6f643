"""The sync service: ``python -m reelsync.service`` keeps a search index current until it is stopped.

Settings come from the environment:

* ``REELSYNC_SOURCE``: the catalog, a folder of Parquet tables or a ``jdbc:`` URL
  (with ``REELSYNC_DB_USER``, ``REELSYNC_DB_PASSWORD`` and ``REELSYNC_DB_SCHEMA``, default ``content``)
* ``REELSYNC_INDEX_URL``: the search index
* ``REELSYNC_STATE``: a folder for cursors and collections, on storage that all executors share
* ``REELSYNC_INTERVAL``: seconds between cycles, default 30
"""

from __future__ import annotations

import functools
import os
from collections.abc import Mapping
from contextlib import closing

from pyspark.sql import SparkSession

from reelsync.plans.sync import CycleReport, Target, publish, run_forever
from reelsync.session import build_session
from reelsync.sinks.bulk import deliver_bulk
from reelsync.sinks.mapping import create_indexes
from reelsync.sources.catalog import Catalog
from reelsync.sources.jdbc import read_catalog


def open_catalog(spark: SparkSession, env: Mapping[str, str]) -> Catalog:
    source = env["REELSYNC_SOURCE"]
    if not source.startswith("jdbc:"):
        return Catalog(spark, source)
    login = {name: env[key] for name, key in (("user", "REELSYNC_DB_USER"), ("password", "REELSYNC_DB_PASSWORD"))
             if key in env}
    return read_catalog(spark, source, env.get("REELSYNC_DB_SCHEMA", "content"), login, one_moment=True)


def load_from_database(spark: SparkSession, env: Mapping[str, str]) -> list[CycleReport]:
    """Build all collections from the source as of one moment, and publish them together below ``REELSYNC_STATE``."""
    with closing(open_catalog(spark, env)) as cat:
        return publish(cat, Target(spark, env["REELSYNC_STATE"].rstrip("/")))


def run(spark: SparkSession, env: Mapping[str, str], **loop) -> list:
    """Runs the service with the settings of ``env``; ``loop`` goes to :func:`reelsync.plans.sync.run_forever`."""
    create_indexes(env["REELSYNC_INDEX_URL"])
    index = functools.partial(deliver_bulk, url=env["REELSYNC_INDEX_URL"])
    target = Target(spark, env["REELSYNC_STATE"].rstrip("/"), index=index)
    return run_forever(lambda: open_catalog(spark, env), target,
                       interval=float(env.get("REELSYNC_INTERVAL", "30")), links=True, **loop)


if __name__ == "__main__":
    run(build_session(), os.environ)
