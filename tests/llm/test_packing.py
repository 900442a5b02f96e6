"""Packing of documents into sequences: exact tokens, no gaps, few sequences."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartlens.llm import packing

SCHEMA = "doc_id long, text string, piece string"


@pytest.fixture(scope="module")
def tokens():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]


def packed(docs, **options):
    return packing.pack_documents(docs, packing.default_vocabulary(), **options).collect()


def check_places(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_pieces_rebuild_every_document(spark, tokens):
    rng = random.Random(1)
    words = ["the", " of", "\n", "été", "don't", "  ", "12", "漢字", "<|endoftext|>", "!?", "😀"]
    texts = {k: "".join(rng.choices(words, k=rng.randrange(400))) for k in range(60)}
    texts |= {60: None, 61: "", 62: "word " * 5000, 63: "x" * 20_000, 64: " " * 1_000_000, 65: "a" + "\n" * 1_000_000 + "b"}
    rows = packed(spark.createDataFrame([(k, t, "") for k, t in texts.items()], SCHEMA), capacity=128)
    found = defaultdict(list)
    for r in rows:
        found[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    for doc_id, text in texts.items():
        ids, at = tokens(text), 0
        for number, (piece, start, length, crc) in enumerate(sorted(found[doc_id])):
            assert (piece, start) == (number, at)
            assert length == 128 or number == 0
            assert crc == zlib.crc32(np.array(ids[at : at + length], dtype="<u4").tobytes())
            at += length
        assert at == len(ids)
    check_places(rows, 128)


def test_rounds_over_several_tasks_come_close_to_full_sequences(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(k, "the " * rng.randrange(1, 120), "") for k in range(3000)], SCHEMA)
    rows = packed(docs, capacity=128, items_per_task=500)
    sequences = check_places(rows, 128)
    assert sequences <= 1.01 * sum(r["length"] for r in rows) / 128 + 1


def test_tiny_pieces_of_many_bins(spark):
    docs = spark.createDataFrame([(k, None, "") for k in range(2000)], SCHEMA)
    assert check_places(packed(docs, capacity=100, items_per_task=300), 100) <= 21


def test_pieces_that_never_fit_together_end_the_rounds(spark):
    docs = spark.createDataFrame([(k, "the " * 80, "") for k in range(300)], SCHEMA)
    assert check_places(packed(docs, capacity=128, items_per_task=50), 128) == 300


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", ""), (1, "a b", ""), (None, "c", "")], SCHEMA)
    assert len(packed(docs)) == 3
    assert packed(docs.limit(0)) == []


def test_best_fit_takes_the_tightest_bin():
    opened, offsets = packing.best_fit(np.array([6, 7, 3, 4]), 10)
    assert opened.tolist() == [0, 1, 1, 0] and offsets.tolist() == [0, 0, 7, 6]
