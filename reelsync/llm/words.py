"""Words, windows and tables shared by the text operators.

Texts are handled as UTF-8 bytes: ``bytes.split()`` cuts exactly at space and
``\\t \\n \\v \\f \\r``, and ``bytes.lower()`` changes ``A-Z`` alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Most bytes that a task sends to Python at once.
BATCH_BYTES = 16 << 20

#: Maps A-Z to a-z and every ASCII character but letters and digits to a space.
FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def arrow_udf(function, returns: str):
    """``function`` of Arrow arrays as a column function.

    Spark sends a batch to Python when it has so many rows; texts differ so much in
    length that the session's batches are limited in bytes as well.
    """
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return F.arrow_udf(function, returns)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def folded_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


def number_words(words: list[bytes]) -> np.ndarray:
    """The words as integers, equal where the words are equal."""
    numbers: dict[bytes, int] = {}
    return np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))


def window_keys(numbers: np.ndarray, size: int) -> np.ndarray:
    """One integer per window of ``size`` consecutive words, equal exactly where windows are equal."""
    n = len(numbers) - size + 1
    if n <= 0:
        return np.empty(0, np.int64)
    base = int(numbers.max()) + 1
    keys, bound = numbers[:n], base
    for k in range(1, size):
        if bound * base >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
            bound = int(keys.max()) + 1
        keys = keys * base + numbers[k:k + n]
        bound *= base
    return keys
