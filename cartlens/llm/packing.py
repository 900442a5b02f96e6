"""Packing of tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut, so that every piece but the first
fills a sequence by itself.  The rest is packed by hierarchical best fit: each
task packs a bounded number of pieces into bins and finishes the fullest ones.  The
bins with the most room are dealt out again to fewer tasks, where whole bins are the
items of the next round.  Every task gets an even mix of sizes, so that large items
find small ones wherever they are.  No task ever holds more than about
``ITEMS_PER_TASK`` items, however many documents there are.
"""

from __future__ import annotations

import base64
import math
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlens.runtime import cut_lineage
from cartlens.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
# Most bins that one task packs at a time: about 100 MB of its memory.
ITEMS_PER_TASK = 200_000
# A bin with this many free tokens or fewer is finished (0.2 % of a sequence).
NEARLY_FULL = 2
# The share of a task's items that may go to the next round, as bins.  After best fit, at most one bin of a
# task is less than half full, and only such a bin can still join another.
KEPT_SHARE = 0.1

# How the byte-level vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# So much white space in a row overflows the quick encoder's stack.
LONG_BLANK = re.compile(r"\s{10000}")

PIECES = "item long, deal long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=2)
def encoder(ranks: bytes, definition: str) -> Callable[[str], list[int]]:
    """Turns a text into token ids, as the tokenizer of the given definition does.

    ``ranks`` is the content of a rank file, with one base64 token and its id a line.  It
    gives the same ids several times as fast, except for texts with special tokens or
    very long white space, which take the slower way.
    """
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    quick = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}).encode_ordinary
    slow = Tokenizer.from_str(definition)
    special = [token.content for token in slow.get_added_tokens_decoder().values()]

    def encode(text: str) -> list[int]:
        if any(token in text for token in special) or (len(text) >= 10_000 and LONG_BLANK.search(text)):
            return slow.encode(text, add_special_tokens=False).ids
        return quick(text)

    return encode


def default_vocabulary() -> str:
    """The byte-level vocabulary of 50,257 tokens in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")


def token_pieces(
    docs: DataFrame, vocabulary: str, id: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row per piece of each document's token ids, which end with ``END_OF_DOCUMENT``.

    Columns: ``id``; ``item``, unique to the piece; ``piece``, from 0; ``start``,
    the document's tokens before it; ``length``; ``ids_crc32`` over its ids as
    little-endian 32-bit numbers.  A null text counts as empty and gives one
    piece of one token.  ``deal`` numbers the pieces of a batch by length.  The
    vocabulary, a definition in ``<vocabulary>.json`` and its ranks in
    ``<vocabulary>.tiktoken``, is read here and sent along with the tasks.
    """
    with open(f"{vocabulary}.tiktoken", "rb") as file:
        ranks = file.read()
    with open(f"{vocabulary}.json", encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks, definition)
        item = TaskContext.get().partitionId() << 40
        for batch in batches:
            owner, rows = [], []
            for at, value in enumerate(batch.column(1)):
                ids = [*encode(value.as_py() or ""), END_OF_DOCUMENT]
                data = memoryview(np.array(ids, dtype="<u4").tobytes())
                start, end = 0, len(ids) % capacity or min(capacity, len(ids))
                piece = 0
                while start < len(ids):
                    owner.append(at)
                    rows.append((item, piece, start, end - start, zlib.crc32(data[4 * start : 4 * end])))
                    item, piece, start, end = item + 1, piece + 1, end, end + capacity
            columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            deal = np.empty_like(columns[3])
            deal[np.argsort(columns[3], kind="stable")] = np.arange(len(rows)) + columns[0, :1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(owner, pa.int64())),
                    pa.array(columns[0]),
                    pa.array(deal),
                    pa.array(columns[1].astype(np.int32)),
                    *map(pa.array, columns[2:]),
                ],
                names=["id", "item", "deal", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(cut, f"id {kind}, {PIECES}")


def best_fit(fills: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For items of the given sizes, the index of the item that opened each one's bin, and its offset there.

    Larger items go first, each into the open bin with the least room that still holds it.
    """
    opened, offsets = np.empty(len(fills), dtype=np.int64), np.empty(len(fills), dtype=np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # open bins by free tokens
    some = 0  # bit r is set while room[r] has a bin
    for at in np.argsort(-fills, kind="stable").tolist():
        size = int(fills[at])
        fitting = some >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            bin_ = room[free].pop()
            if not room[free]:
                some ^= 1 << free
        else:
            free, bin_ = capacity, at
        opened[at], offsets[at] = bin_, capacity - free
        if free > size:
            room[free - size].append(bin_)
            some |= 1 << (free - size)
    return opened, offsets


def pack_round(items: DataFrame, tasks: int, capacity: int) -> DataFrame:
    """Pack ``items`` (``item``, ``deal``, ``length``) within each of ``tasks`` tasks.

    The result has the ``bin`` of every item, named after the item that opened it, and its ``offset`` there.  The
    items that opened one of the bins for the next round also have that bin's ``length`` and ``deal``, others null.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        if not found:
            return
        item, length = (np.concatenate([b.column(k).to_numpy() for b in found]) for k in range(2))
        opened, offsets = best_fit(length, capacity)
        fills = np.bincount(opened, weights=length, minlength=len(item)).astype(np.int64)
        bins = np.flatnonzero(fills)
        roomy = bins[np.argsort(fills[bins], kind="stable")][: math.ceil(KEPT_SHARE * len(item))]
        roomy = roomy[fills[roomy] < capacity - NEARLY_FULL]
        deal = np.full(len(item), -1)
        deal[roomy] = np.arange(len(roomy)) + TaskContext.get().partitionId()
        done = deal < 0
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, (item, item[opened], offsets)), pa.array(fills, mask=done), pa.array(deal, mask=done)],
            names=["item", "bin", "offset", "length", "deal"],
        )

    dealt = items.repartitionById(tasks, F.pmod("deal", F.lit(tasks)).cast("int")).select("item", "length")
    return dealt.mapInArrow(pack, "item long, bin long, offset long, length long, deal long")


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    id: str = "doc_id",
    text: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    items_per_task: int = ITEMS_PER_TASK,
) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``capacity`` tokens.

    Columns: ``id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``; the pieces of a sequence follow each other
    without gaps from offset 0.  Sequence ids ascend in the order of ``docs``, by
    the piece at offset 0.  Repeated rows are packed as often as they
    come; other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    pieces = cut_lineage(token_pieces(docs, vocabulary, id, text, capacity), "pieces")
    rest = pieces.where(F.col("length") < capacity).select("item", "deal", "length")
    count, rounds = rest.count(), []
    while count:
        tasks = math.ceil(count / items_per_task)
        rounds.append(cut_lineage(pack_round(rest, tasks, capacity), "bins"))
        rest = rounds[-1].where("deal is not null").select(F.col("bin").alias("item"), "deal", "length")
        count = rest.count() if tasks > 1 else 0
    # A piece without a bin fills one by itself.  A bin of one round is an item of the next.
    where = pieces.select("id", "piece", "start", "length", "ids_crc32", F.col("item").alias("bin"), F.lit(0).cast("long").alias("offset"))
    for placed in rounds:
        placed = placed.select(F.col("item").alias("bin"), F.col("bin").alias("next"), F.col("offset").alias("more"))
        where = where.join(placed, "bin", "left").select(
            "id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            F.coalesce("next", "bin").alias("bin"),
            (F.col("offset") + F.coalesce("more", F.lit(0))).alias("offset"),
        )
    return where.select(F.col("id").alias(id), "piece", "start", "length", "ids_crc32", F.col("bin").alias("sequence_id"), "offset")


def packed_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, root, "documents"), default_vocabulary())
