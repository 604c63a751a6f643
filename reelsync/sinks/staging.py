"""Pinning intermediate results to reliable storage.

``DataFrame.checkpoint()`` on an uncached plan computes it twice (once for the
action, once to write the checkpoint). Writing a Parquet table into the shared
folder and reading it back computes it once, cuts the lineage the same way and
survives lost executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelsync.session import shared_root

#: Documents are mostly ids, which only an entropy coder makes smaller.
COMPRESSION = "zstd"

#: Folders written by :func:`stage` on the way to a result; None outside :func:`stage_result`.
_on_the_way: ContextVar[list[str] | None] = ContextVar("_on_the_way", default=None)


def _new_folder(spark: SparkSession, label: str, root: str | None) -> str:
    return f"{root or shared_root(spark) + '/reelsync'}/staging/{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, label: str, root: str | None = None) -> DataFrame:
    """Write ``df`` once below ``root`` (default: the shared folder) and return it read back."""
    path = _new_folder(df.sparkSession, label, root)
    if (folders := _on_the_way.get()) is not None:
        folders.append(path)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.parquet(path)


def stage_result(make: Callable[[], DataFrame], label: str) -> DataFrame:
    """As :func:`stage` for what ``make`` returns; tables that it staged on the way are deleted then.

    A job of many steps so leaves one table in the shared folder instead of all of
    them. Calls can be nested.
    """
    folders: list[str] = []
    outer = _on_the_way.set(folders)
    try:
        df = make()
        path = _new_folder(df.sparkSession, label, None)
        df.write.parquet(path, compression=COMPRESSION)
    finally:
        _on_the_way.reset(outer)
        for folder in folders:
            _delete(SparkSession.active(), folder)
    if (above := _on_the_way.get()) is not None:
        above.append(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def staged(df: DataFrame, label: str, root: str | None = None) -> Iterator[DataFrame]:
    """As :func:`stage`, for work that ends with the block: its folder is deleted on the way out."""
    spark = df.sparkSession
    path = _new_folder(spark, label, root)
    try:
        df.write.parquet(path, compression=COMPRESSION)
        yield spark.read.parquet(path)
    finally:
        _delete(spark, path)


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
