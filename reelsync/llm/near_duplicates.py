"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its five-word shingles; two are linked where their sets
have a Jaccard similarity of at least ``SIMILAR``. Documents with equal sets are
one node from the start. Then, in each of several independent trees:

* documents branch by a minwise token, so similar ones tend to stay together;
* a node with too many documents branches again, each document along two tokens
  that the path chooses, until nodes are small; one that stays large is cut into
  parts, and every two parts are a small node, so all its documents meet;
* in small nodes all documents are compared by their 64 minwise tokens.

A tree misses a pair at the threshold in about one of six cases, ten trees in one
of 10**7. What the comparisons connect, loosely, is compared again on full sets:
each full set is sent to one task, or, for a group too large for a task, to the
group's small nodes. Links are confirmed there and joined into components. Within a
group, documents already connected are not compared again: that finds the same
components, without a quadratic number of pairs.

Documents without words have an empty set and are linked with nothing. A null id
is an id of its own; repeated rows have equal sets and are linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.llm.grouping import by_group, connected_components, groups
from reelsync.llm.words import arrow_udf, table, word_count
from reelsync.sinks.staging import stage, stage_result

SHINGLE = 5
SIMILAR = 0.85
#: Share of equal minwise tokens from which on full sets are compared: four deviations below ``SIMILAR``.
LOOSE = 0.65
TREES = 10
TOKENS = 64
#: Documents and shingles of a small node.
NODE_DOCUMENTS = 4000
NODE_SHINGLES = 4_000_000
#: Levels after which a node that stays large, as its documents are much alike, is compared in blocks.
DEPTH = 6

_ODD = np.random.default_rng(1).integers(2**63, size=TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.random.default_rng(2).integers(2**63, size=SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """The sorted 64-bit hashes of the distinct shingles; fewer words than a shingle are one.

    Words are hashed by Python, whose seed Spark sets alike in all workers.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    size = min(SHINGLE, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += (hashes[k:k + n] ^ (hashes[k:k + n] >> np.uint64(31))) * _PLACE[k]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0x9E3779B97F4A7C15)
    return np.unique(total ^ (total >> np.uint64(29)))


def minwise(hashes: np.ndarray) -> np.ndarray:
    """For each of ``TOKENS`` orders of all shingles, a mark of the set's first."""
    least = np.full(TOKENS, 2**64 - 1, np.uint64)
    for start in range(0, len(hashes), 4096):
        np.minimum(least, (hashes[start:start + 4096, None] * _ODD).min(0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def set_id(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def _sketch(texts: pa.Array) -> pa.Array:
    sets = [shingles(t) for t in texts.to_pylist()]
    return pa.StructArray.from_arrays(
        [pa.array([len(s) for s in sets], pa.int64()), pa.array(map(set_id, sets), pa.binary()),
         pa.array([minwise(s).tobytes() for s in sets], pa.binary())], ["n_shingles", "set_id", "tokens"])


def _full_set(texts: pa.Array) -> pa.Array:
    sets = [shingles(t) for t in texts.to_pylist()]
    return pa.StructArray.from_arrays(
        [pa.array(map(set_id, sets), pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
        ["set_id", "hashes"])


def small_nodes(sets: DataFrame) -> DataFrame:
    """``node, set_id``: where each of ``set_id, n_shingles, tokens`` ends up in each tree."""
    def token(at: str) -> str:
        return f"substring(tokens, 4 * ({at}) + 1, 4)"

    roots = F.array(*[F.expr(f"xxhash64({t}, {token(str(t))})") for t in range(TREES)])
    level = sets.select("set_id", "n_shingles", F.explode(roots).alias("node"))
    leaves = None
    for depth in range(DEPTH + 1):
        sizes = stage(level.groupBy("node").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("weight"))
                      .where("docs > 1"), "nodes")
        large = (F.col("docs") > 64) & ((F.col("docs") > NODE_DOCUMENTS) | (F.col("weight") > NODE_SHINGLES))
        small = level.join(sizes.where(~large), "node").select("node", "set_id")
        leaves = small if leaves is None else leaves.union(small)
        if sizes.where(large).isEmpty():
            return leaves
        level = level.join(sizes.where(large), "node")
        if depth < DEPTH:
            paths = [f"xxhash64(node, {b}, {token(f'pmod(xxhash64(node, {b}), {TOKENS})')})" for b in (1, 2)]
            level = stage(level.join(sets.select("set_id", "tokens"), "set_id").select(
                "set_id", "n_shingles", F.explode(F.array(*map(F.expr, paths))).alias("node")), "paths")
    parts = F.ceil(2 * F.greatest(F.col("docs") / NODE_DOCUMENTS, F.col("weight") / NODE_SHINGLES))
    dealt = level.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("node", "set_id"), "parts"))
    blocks = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return leaves.union(blocks.where("part <> other").select(
        F.xxhash64("node", F.least("part", "other"), F.greatest("part", "other")).alias("node"), "set_id"))


def connect(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links each of ``n`` items to the first of its component.

    ``near`` tells which of the items left are linked to one. Each item is
    compared with those that no component has yet.
    """
    left = np.arange(n)
    while len(left) > 1:
        first, left = int(left[0]), left[1:]
        reached = [first]
        while reached and len(left):
            linked = near(reached.pop(), left)
            for item in left[linked].tolist():
                reached.append(item)
                yield item, first
            left = left[~linked]


def alike(tokens: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    """Compares by the share of equal minwise tokens."""
    return lambda item, left: (tokens[left] == tokens[item]).mean(1) >= LOOSE


def similar(sets: list[np.ndarray]) -> Callable[[int, np.ndarray], np.ndarray]:
    """Compares by the Jaccard similarity of the full sets.

    All sets lie in one array, so one pass finds an item's overlap with the others.
    The array is cut down as fewer items are left.
    """
    sizes = np.array([len(s) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    numbered = np.split(numbers, ends[:-1])
    marks = np.zeros(len(numbers), np.int64)
    held = {"items": np.arange(len(sets)), "numbers": numbers, "starts": ends - sizes}

    def near(item: int, left: np.ndarray) -> np.ndarray:
        if 2 * len(left) < len(held["items"]):
            held.update(items=left, numbers=np.concatenate([numbered[i] for i in left]),
                        starts=np.cumsum(sizes[left]) - sizes[left])
        marks[numbered[item]] = 1
        common = np.add.reduceat(marks[held["numbers"]], held["starts"])
        marks[numbered[item]] = 0
        common = common[np.searchsorted(held["items"], left)]
        return common * 100 >= (sizes[item] + sizes[left] - common) * round(100 * SIMILAR)

    return near


def _links(rows: DataFrame, group: str, value: str, compare: Callable) -> DataFrame:
    """Links ``a, b`` between the sets of each group; ``compare`` gets the group's values."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in groups(batches, group):
            ids = members["set_id"].to_pylist()
            pairs = list(connect(len(ids), compare(members[value].to_pylist())))
            if pairs:
                yield pa.RecordBatch.from_pydict({
                    "a": pa.array([ids[i] for i, _ in pairs], pa.binary()),
                    "b": pa.array([ids[j] for _, j in pairs], pa.binary())})

    return by_group(rows.select(group, "set_id", value), group, "set_id").mapInArrow(link, "a binary, b binary")


def loose_groups(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """``set_id, group``: sets that minwise tokens connect, and the tasks that compare them in full."""
    loose = _links(nodes.join(sets.select("set_id", "tokens"), "set_id"), "node", "tokens",
                   lambda tokens: alike(np.frombuffer(b"".join(tokens), np.uint32).reshape(-1, TOKENS)))
    found = (connected_components(loose).withColumnRenamed("node", "set_id")
             .join(sets.select("set_id", "n_shingles"), "set_id"))
    sizes = found.groupBy("component").agg(F.sum("n_shingles").alias("weight"))
    found = stage(found.join(sizes, "component"), "loose-groups")
    small = found.where(F.col("weight") <= NODE_SHINGLES).select("set_id", F.xxhash64("component").alias("group"))
    large = found.where(F.col("weight") > NODE_SHINGLES).select("set_id").join(nodes, "set_id")
    return small.union(large.select("set_id", F.col("node").alias("group")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, row_key, n_shingles, class_key, component_id`` of every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id that links lead to, the document's own
    included. ``class_key`` tells classes apart even where ids repeat; it is null
    without words. ``row_key`` is :func:`row_key`.
    """
    sketch = arrow_udf(_sketch, "struct<n_shingles:bigint,set_id:binary,tokens:binary>")
    sketches = stage(docs.select("doc_id", row_key().alias("row_key"), sketch("text").alias("s"))
                     .select("doc_id", "row_key", "s.*"), "sketches")
    classes = stage_result(lambda: _classes(docs, sketches), "classes")
    return sketches.drop("tokens").join(classes, "set_id", "left").select(
        "doc_id", "row_key", "n_shingles", "class_key",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _classes(docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """``set_id, class_key, component_id`` of every different set."""
    full_set = arrow_udf(_full_set, "struct<set_id:binary,hashes:binary>")
    sets = stage(sketches.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("least_id"), F.max("n_shingles").alias("n_shingles"),
        F.max("tokens").alias("tokens")), "sets")
    grouped = loose_groups(sets, stage(small_nodes(sets), "small-nodes"))

    owners = grouped.select("set_id").distinct().join(sets, "set_id").select(
        F.col("least_id"), F.col("set_id").alias("_set"))
    full = (docs.select("doc_id", "text").join(owners, F.col("doc_id").eqNullSafe(F.col("least_id")))
            .withColumn("s", full_set("text")).where("s.set_id = _set").select("s.*")
            .dropDuplicates(["set_id"]))
    links = _links(full.join(grouped, "set_id"), "group", "hashes",
                   lambda hashes: similar([np.frombuffer(h, np.uint64) for h in hashes]))
    linked = connected_components(links).withColumnRenamed("node", "set_id").join(
        sets.select("set_id", "least_id"), "set_id")
    names = linked.groupBy("component").agg(F.min("least_id").alias("name"))
    return sets.select("set_id", "least_id").join(
        linked.join(names, "component").select("set_id", "component", "name"), "set_id", "left").select(
        "set_id", F.coalesce("component", "set_id").alias("class_key"),
        F.coalesce("name", "least_id").alias("component_id"))


def row_key():
    """Tells rows apart by id and text, nulls included."""
    return F.xxhash64("doc_id", "text")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of the smallest id of each class; documents without words stay."""
    classes = near_duplicates(docs)
    kept = (classes.where("n_shingles > 0").groupBy("class_key")
            .agg(F.min(F.struct("doc_id", "row_key")).alias("first"))
            .select(F.col("first.row_key").alias("_key")))
    worded = docs.where(word_count(F.col("text")) > 0).withColumn("_key", row_key())
    return (worded.join(kept, "_key").dropDuplicates(["_key"]).select(*[F.col(f"`{c}`") for c in docs.columns])
            .union(docs.where(word_count(F.col("text")) == 0)))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and whether it is the one to keep."""
    found = near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id",
                        (F.col("doc_id") == F.col("component_id")).alias("kept"))
