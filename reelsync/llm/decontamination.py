"""Benchmark decontamination by a prefix-filtered containment join.

A benchmark item is a set of windows of 13 consecutive words (a shorter item is
one window). A window can only occur where all its shingles (three consecutive
words) occur, so it is enough to look for one of them: the rarest in the corpus,
counted over all documents. Where a document has it, the shingle's place in the
window gives the only start the window can have there; starts that would leave
the text are dropped, and the rest are compared word by word.

The benchmark is joined in blocks of a bounded number of bytes, each sent to all
tasks, so documents are never shuffled and a benchmark of any size fits.

Words are runs of letters, digits and non-ASCII characters, with ``A-Z`` in lower
case. Null and empty texts have no words and no hits; items without words match
nothing; items with a null id count as hits but are not listed. Repeated
documents are judged one by one, repeated items are listed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.llm.words import arrow_udf, folded_words, table

WINDOW = 13
SHINGLE = 3

HITS = "struct<n_words:bigint,spans:array<bigint>,items:array<string>>"


class Block:
    """The windows of some benchmark items, found by their rarest shingle.

    Words are numbered from 1; a document word that no item has is 0. Shingles
    are packed into one integer, which bounds the words of a block at 2**21.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        self.items = [i for i, _ in items]
        found: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
        for item, (_, text) in enumerate(items):
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in folded_words(text)]
            size = min(window, len(words))
            for start in range(len(words) - size + 1 if size else 0):
                found.setdefault(size, []).append((item, tuple(words[start:start + size])))
        self.base = len(self.numbers) + 1
        if self.base >= 2**21:
            raise ValueError("a benchmark block has too many different words; use smaller blocks")
        self.windows = {size: np.array([w for _, w in rows], np.int64) for size, rows in found.items()}
        self.owner = {size: np.array([i for i, _ in rows], np.int64) for size, rows in found.items()}
        self.shingles = {size: self._pack(rows, min(SHINGLE, size)) for size, rows in self.windows.items()}
        self.known = {width: np.unique(np.concatenate(
            [s.ravel() for size, s in self.shingles.items() if min(SHINGLE, size) == width]))
            for width in {min(SHINGLE, size) for size in self.windows}}
        self.prefixes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def _pack(self, words: np.ndarray, width: int) -> np.ndarray:
        """The shingles of ``width`` words along the last axis; 0 where a word is unknown."""
        n = words.shape[-1] - width + 1
        packed, whole = words[..., :n], words[..., :n] > 0
        for k in range(1, width):
            packed = packed * self.base + words[..., k:k + n]
            whole = whole & (words[..., k:k + n] > 0)
        return np.where(whole, packed, 0)

    def number(self, text: str | None) -> np.ndarray:
        words = folded_words(text)
        get = self.numbers.get
        return np.array([get(w, 0) for w in words], np.int64)

    def count(self, texts: list[str | None]) -> dict[int, np.ndarray]:
        """How often each known shingle occurs in the texts, by shingle width."""
        counts = {width: np.zeros(len(known), np.int64) for width, known in self.known.items()}
        for text in texts:
            words = self.number(text)
            for width, known in self.known.items():
                if len(words) >= width:
                    packed = self._pack(words, width)
                    packed = packed[packed > 0]
                    at = np.minimum(np.searchsorted(known, packed), len(known) - 1)
                    counts[width] += np.bincount(at[known[at] == packed], minlength=len(known))
        return counts

    def order(self, counts: dict[int, np.ndarray]) -> None:
        """Files each window under its rarest shingle, given the corpus counts."""
        for size, shingles in self.shingles.items():
            width = min(SHINGLE, size)
            offset = counts[width][np.searchsorted(self.known[width], shingles)].argmin(1)
            key = shingles[np.arange(len(shingles)), offset]
            by_key = np.argsort(key, kind="stable")
            self.prefixes[size] = key[by_key], by_key, offset[by_key]

    def match(self, text: str | None) -> tuple[int, np.ndarray, set[str]]:
        """Words of the text, a mark for each word inside a window, and the items found."""
        words = self.number(text)
        hit, items = np.zeros(len(words) + 1, np.int64), set()
        packed = {w: self._pack(words, w) for w in self.known if len(words) >= w}
        for size, (keys, window, offset) in self.prefixes.items():
            if len(words) < size:
                continue
            shingles = packed[min(SHINGLE, size)]
            at = np.flatnonzero(shingles)
            first = np.searchsorted(keys, shingles[at])
            some = keys[np.minimum(first, len(keys) - 1)] == shingles[at]
            at, first = at[some], first[some]
            times = np.searchsorted(keys, shingles[at], "right") - first
            entry = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
            start = np.repeat(at, times) - offset[entry]
            inside = (start >= 0) & (start + size <= len(words))
            start, rows = start[inside], window[entry[inside]]
            same = (words[start[:, None] + np.arange(size)] == self.windows[size][rows]).all(1)
            np.add.at(hit, start[same], 1)
            np.add.at(hit, start[same] + size, -1)
            items.update(self.items[i] for i in np.unique(self.owner[size][rows[same]]))
        return len(words), np.cumsum(hit[:-1]) > 0, items - {None}


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Block]:
    """The benchmark's items in blocks of about ``block_bytes``."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    for number in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        yield Block([(r["item_id"], r["text"]) for r in part.toLocalIterator()])


def _rarity(docs: DataFrame, block: Block) -> dict[int, np.ndarray]:
    """Occurrences of the block's shingles in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, counts in block.count(batch["text"].to_pylist()).items():
                some = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict({
                    "width": np.full(len(some), width), "shingle": some, "n": counts[some]})

    found = (docs.select("text").mapInArrow(count, "width bigint, shingle bigint, n bigint")
             .groupBy("width", "shingle").agg(F.sum("n").alias("n")))
    counts = {width: np.zeros(len(known), np.int64) for width, known in block.known.items()}
    for row in found.toLocalIterator():
        counts[row["width"]][row["shingle"]] = row["n"]
    return counts


def find_contamination(docs: DataFrame, benchmark: DataFrame, block_bytes: int = 16 << 20) -> DataFrame:
    """``docs`` with a struct ``hits``.

    ``n_words``; ``spans``, the starts and ends of the merged runs of hit words,
    one after the other; ``items``, the ids of the items found.
    """
    docs = docs.withColumn("hits", F.lit(None).cast(HITS))
    for block in _blocks(benchmark, block_bytes):
        if block.windows:
            block.order(_rarity(docs, block))
        docs = docs.withColumn("hits", _matcher(block)("text", "hits"))
    return docs


def _matcher(block: Block):
    def match(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = []
        for text, before in zip(texts.to_pylist(), earlier.to_pylist()):
            n, hit, items = block.match(text)
            if before:
                for start, end in zip(before["spans"][::2], before["spans"][1::2]):
                    hit[start:end] = True
                items |= set(before["items"])
            edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
            rows.append({"n_words": n, "spans": edges.tolist(), "items": sorted(items)})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.int64())),
                                         ("items", pa.list_(pa.string()))]))
    return arrow_udf(match, HITS)


def with_verdict(found: DataFrame, min_share: int = 20) -> DataFrame:
    """Adds ``n_hit`` and ``contaminated``: at least one word in ``min_share`` lies in a window."""
    n_hit = F.aggregate(
        F.transform("hits.spans", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)),
        F.lit(0).cast("long"), lambda total, x: total + x)
    return found.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * min_share >= F.col("hits.n_words")))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = with_verdict(find_contamination(table(spark, tables_dir, "documents").select("doc_id", "text"),
                                            table(spark, tables_dir, "benchmark")))
    return found.select(
        "doc_id", "hits.n_words", "n_hit", F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hits.items"), ","), 256).alias("items_sha256"), "contaminated")
