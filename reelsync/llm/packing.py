"""Packing documents into training sequences of equal length, with little padding.

Documents become token ids, each with an end id. What exceeds a sequence is cut into
full pieces; the rest of it, and every shorter document, is packed whole. The packs
are planned over the histogram of lengths, shortest pack first: lengths are placed
from the longest to the shortest, each into the pack that holds least so far, and a
new pack is opened where that one has no room. A plan lists patterns (which lengths
lie together) with their numbers of packs, so it is small however many documents
there are. Pieces of equal length are interchangeable: each takes the place that its
rank among them has in the plan.

A popular length is ranked in slices, one task each. Nulls: a null text is empty, so
it holds the end id alone; other columns are carried along. Equal rows get places of
their own. No rows give no pieces.
"""

from __future__ import annotations

import functools
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsync.llm.words import arrow_udf, table
from reelsync.sinks.staging import stage

#: Ids of a sequence.
SEQUENCE = 4096
#: The id after every document.
END = 2
#: Pieces of one length that a task ranks.
SLICE_ROWS = 500_000
#: Words that a Python worker remembers the ids of, before it starts anew.
KNOWN_WORDS = 500_000
#: Different words, and bytes of text, that are handled at once, which bounds the memory.
SOME_WORDS, SOME_BYTES = 20_000, 2 << 20

#: A run of places in the plan: pieces of a length, from the ``rank``-th on, lie ``many``
#: to a sequence, from ``sequence`` on and from ``offset`` on in each.
PLACES = np.dtype([("length", "i8"), ("rank", "i8"), ("sequence", "i8"), ("offset", "i8"), ("many", "i8")])


class WordTokenizer:
    """Token ids of texts, for a lower-casing tokenizer that joins nothing across white space or punctuation.

    Each different word is tokenized once, which is several times faster than whole texts.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # such strings in a text are ordinary text
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def _numbers(self, words: list[str]) -> np.ndarray:
        """The number of each word, whose ids lie at ``ids[starts[number]:starts[number + 1]]``."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        unknown = [w for w in words if w not in self.known]
        for at in range(0, len(unknown), SOME_WORDS):
            new = unknown[at:at + SOME_WORDS]
            found = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            ends = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(new)), "right")
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.starts = np.concatenate([self.starts, len(self.ids) + ends])
            self.ids = np.concatenate([self.ids, np.array(found.ids, "<u4")])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        read = np.cumsum(pc.binary_length(pc.fill_null(texts, "")).to_numpy())
        start = 0
        while start < len(texts):
            end = max(start + 1, int(np.searchsorted(read, read[start] + SOME_BYTES)))
            yield from self._encode(texts.slice(start, end - start))
            start = end
        pa.default_memory_pool().release_unused()  # else a worker keeps its largest batch

    def _encode(self, texts: pa.Array) -> list[np.ndarray]:
        # a letter and a mark after it are never one token, so "end." and "end," need not be words of their own
        parted = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), r"(\pL)([.,;:!?])", r"\1 \2")
        words = pc.ascii_split_whitespace(parted)
        different = words.flatten().dictionary_encode()
        word = self._numbers(different.dictionary.to_numpy(zero_copy_only=False).tolist())[different.indices.to_numpy()]
        first, lengths = self.starts[word], self.starts[word + 1] - self.starts[word]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(first - ends[:-1], lengths) + np.arange(ends[-1])]
        offsets = words.offsets.to_numpy()
        return np.split(ids, ends[offsets - offsets[0]][1:-1])


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a Python worker, which serves many tasks."""
    return WordTokenizer(path)


def cut_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, end: int = END) -> DataFrame:
    """The pieces of every document: its columns but the text, and ``start, length, doc_tokens, ids``.

    ``ids`` are unsigned 32-bit integers, lowest byte first. ``tokenizer`` is the path of a
    file that every executor can read (see :class:`WordTokenizer`).
    """
    def cut(texts: pa.Array) -> pa.Array:
        whole = (np.append(ids, np.array(end, "<u4")) for ids in word_tokenizer(tokenizer).encode(texts))
        return pa.array([[(len(ids), ids[at:at + size].tobytes()) for at in range(0, len(ids), size)] for ids in whole],
                        pa.list_(pa.struct([("doc_tokens", pa.int64()), ("ids", pa.binary())])))

    made = ("start", "length", "doc_tokens", "ids")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (*made, "text")]
    # the texts are named once here, or they would be tokenized for each mention
    pieces = arrow_udf(cut, "array<struct<doc_tokens:bigint,ids:binary>>")("text")
    return (docs.select(*kept, F.posexplode(pieces).alias("_at", "_piece"))
            .select(*kept, (F.col("_at").cast("long") * size).alias("start"),
                    (F.octet_length("_piece.ids") / 4).cast("long").alias("length"), "_piece.*"))


def shortest_pack_first(counts: dict[int, int], size: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns for ``counts`` pieces of each length: (number of packs, [(length, pieces of it), ...]).

    Packs of one pattern are filled together, so the work grows with the number of lengths.
    """
    packs: list[tuple[int, int, int, list]] = []  # content, order of making, number of packs, lengths
    made = 0

    def push(content: int, number: int, lengths: list) -> None:
        nonlocal made
        made += 1
        heapq.heappush(packs, (content, made, number, lengths))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left and packs and packs[0][0] + length <= size:
            content, _, number, lengths = heapq.heappop(packs)
            if left < number:  # only some of these packs get a piece
                push(content, number - left, lengths)
                number = left
            next_content = packs[0][0] if packs else size
            many = max(1, min((size - content) // length, (next_content - content) // length, left // number))
            push(content + many * length, number, [*lengths, (length, many)])
            left -= many * number
        room = size // length
        if left >= room:
            push(room * length, left // room, [(length, room)])
        if left % room:
            push(left % room * length, 1, [(length, left % room)])
    return [(number, lengths) for _, _, number, lengths in sorted(packs)]


def places(patterns: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """:data:`PLACES` of the patterns, in the order of length and rank."""
    taken: dict[int, int] = {}
    runs, sequence = [], 0
    for number, lengths in patterns:
        offset = 0
        for length, many in lengths:
            rank = taken.get(length, 0)
            runs.append((length, rank, sequence, offset, many))
            taken[length] = rank + number * many
            offset += length * many
        sequence += number
    return np.sort(np.array(runs, PLACES), order=["length", "rank"])


def place_pieces(pieces: DataFrame, order: list[str], size: int = SEQUENCE) -> DataFrame:
    """``pieces`` with their ``sequence_id``, from 0, and their ``offset`` in that sequence.

    ``order`` names columns that tell pieces apart, so that reruns place them alike.
    """
    pieces = stage(pieces, "pieces")
    # at most one row per length, whatever the number of pieces
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = places(shortest_pack_first(counts, size))
    slices = pieces.sparkSession.createDataFrame(
        [(length, n // SLICE_ROWS + 1) for length, n in counts.items()], "_length long, _slices long")
    cut = (pieces.join(F.broadcast(slices), F.col("length") == F.col("_length"))
           .withColumn("_slice", F.pmod(F.xxhash64(*order), "_slices")).drop("_length", "_slices"))
    earlier = (cut.groupBy("length", "_slice").agg(F.count("*").alias("_n")).withColumn(
        "_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_slice")) - F.col("_n")).drop("_n"))
    in_slice = Window.partitionBy("length", "_slice").orderBy(*order)
    ranked = cut.withColumn("_number", F.row_number().over(in_slice) - 1).join(earlier, ["length", "_slice"])

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        run = plan[np.searchsorted(plan["length"] << 48 | plan["rank"], length << 48 | rank, "right") - 1]
        pack, slot = np.divmod(rank - run["rank"], run["many"])
        return pa.StructArray.from_arrays([pa.array(run["sequence"] + pack), pa.array(run["offset"] + slot * length)],
                                          ["sequence_id", "offset"])

    placed = arrow_udf(place, "sequence_id long, offset long")("length", F.col("_before") + F.col("_number"))
    kept = [F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]
    return ranked.select(*kept, placed.alias("_place")).select(*kept, "_place.*")


def sequences(placed: DataFrame) -> DataFrame:
    """``sequence_id`` and the joined ``ids`` of each sequence, for :func:`place_pieces` of pieces with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("_parts")).select(
        "sequence_id", F.aggregate("_parts", F.lit(b""), lambda joined, p: F.concat(joined, p["ids"])).alias("ids"))


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every piece of every document, with a checksum of its ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut_documents(table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer)
    narrow = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return place_pieces(narrow, ["doc_id", "start", "ids_crc32"])
