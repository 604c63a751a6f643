"""Packing against whole texts given to the tokenizer one by one."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelsync.llm import packing


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def plain_ids(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")


def test_every_id_of_the_tables_lies_in_one_piece_and_one_place(spark, plain_ids, tables_dir):
    documents = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    pieces, packs = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(spark, tables_dir).orderBy("start", "offset").collect():
        pieces[r["doc_id"]].append(r)
        packs[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(documents)
    for doc_id, found in pieces.items():
        ids, start = plain_ids(documents[doc_id]), 0
        for piece in found:
            part = ids[start:start + piece["length"]]
            assert (piece["start"], piece["doc_tokens"], piece["ids_crc32"]) == (start, len(ids), zlib.crc32(part.tobytes()))
            start += piece["length"]
        assert start == len(ids)
    assert sorted(packs) == list(range(len(packs)))
    padding = 0
    for members in packs.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE
        padding += packing.SEQUENCE - end
    assert padding < 0.03 * packing.SEQUENCE * len(packs)


def test_texts_that_word_borders_could_spoil(plain_ids, path):
    # made up to hold contractions, marks, capitals with several forms, spaces beyond ASCII and special strings
    texts = ["It's don't 'tis rock'n'roll.", "A.B.C... end.And?!more ,x", "İstanbul Å Å STRASSE ß ΑΣ. ǅ", None, "", "   ",
             "a b c\x1cd\x85e", "<|endoftext|> x<|startoftext|>.", "é.x é.y ́ z", "1,234.5 x2.0 ½.", "word " * 5000]
    found = packing.WordTokenizer(path).encode(packing.pa.array(texts))
    assert [ids.tolist() for ids in found] == [plain_ids(t)[:-1].tolist() for t in texts]


def test_plan_places_every_piece_once():
    draw = random.Random(5)
    for size in (1, 7, 64, 4096):
        counts = {draw.randint(1, size): draw.choice([1, 3, 1000, 10**9]) for _ in range(30)}
        patterns = packing.shortest_pack_first(counts, size)
        placed = defaultdict(int)
        for number, lengths in patterns:
            assert 0 < sum(length * many for length, many in lengths) <= size
            for length, many in lengths:
                placed[length] += number * many
        assert placed == counts


def test_sequences_of_odd_rows(spark, path, monkeypatch):
    monkeypatch.setattr(packing, "SLICE_ROWS", 2)  # so that one length is ranked in several slices
    rows = [(1, "one two", "x")] * 9 + [(None, None, None), (2, "w " * 40, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    pieces = packing.cut_documents(docs, path, size=16)
    placed = packing.place_pieces(pieces, ["doc_id", "start"], size=16)
    made = {r["sequence_id"]: len(r["ids"]) // 4 for r in packing.sequences(placed).collect()}
    assert sum(made.values()) == 9 * 3 + 1 + 41 and max(made.values()) <= 16 and len(made) == 5
    assert packing.place_pieces(pieces.limit(0), ["doc_id"], size=16).isEmpty()


