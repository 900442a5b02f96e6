"""Exact de-duplication of texts against a perfect-hash index of known digests.

The index holds every distinct SHA-256 digest of the texts seen so far.  It is
cut into blocks of about a thousand digests by hash.  Each block has a minimal
perfect hash function: one seed per bucket of a few digests sends every digest
of the block to a slot of its own.  A slot holds the whole digest, the id of
the row that stays and the number of equal texts.

A lookup joins a text's digest to its block, computes the slot and compares all
bytes of the digest there.  Texts found are repeats; the others are grouped
among themselves.  Only digests travel, never texts, and a text with very many
copies is a single entry of the index.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.runtime import cut_lineage
from cartlens.sources.tables import read_table

DIGESTS_PER_BLOCK = 1000
DIGESTS_PER_BUCKET = 4
# Seeds tried for a bucket before its digests are left out of the index.
MOST_SEEDS = 1 << 20


@dataclass(frozen=True)
class DigestIndex:
    """``table`` has one row per block; ``blocks`` is their number."""

    table: DataFrame
    blocks: int


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _slot_of(key_hash: int, seed: int, slots: int) -> int:
    """The slot that ``pmod(xxhash64(digest, seed), slots)`` gives, for a digest of hash ``key_hash``."""
    mixed = xxhash.xxh64_intdigest(seed.to_bytes(8, "little"), key_hash)
    return (mixed - (1 << 64) if mixed >> 63 else mixed) % slots


def perfect_hash(hashes: np.ndarray) -> tuple[list[int], list[int]]:
    """Seeds by bucket, and for each slot the position of its key in ``hashes`` or -1.

    A seed of 0 or more is mixed into the hash; a negative one names the slot of
    the bucket's only key directly.  Keys of equal hash can't be told apart;
    their bucket stays out, and lookups don't find its keys.
    """
    slots = len(hashes)
    seeds = [0] * math.ceil(slots / DIGESTS_PER_BUCKET)
    buckets: list[list[int]] = [[] for _ in seeds]
    for at, bucket in enumerate((hashes % len(seeds)).tolist()):
        buckets[bucket].append(at)
    keys = hashes.view(np.uint64).tolist()
    taken = [-1] * slots
    order = sorted(range(len(seeds)), key=lambda b: -len(buckets[b]))
    single = [b for b in order if len(buckets[b]) == 1]
    for b in order[: len(order) - len(single) - sum(not x for x in buckets)]:
        if len({keys[at] for at in buckets[b]}) < len(buckets[b]):
            continue
        for seed in range(MOST_SEEDS):
            places = {_slot_of(keys[at], seed, slots): at for at in buckets[b]}
            if len(places) == len(buckets[b]) and all(taken[p] < 0 for p in places):
                seeds[b] = seed
                for place, at in places.items():
                    taken[place] = at
                break
    free = (place for place, at in enumerate(taken) if at < 0)
    for b, place in zip(single, list(free)):
        seeds[b] = -1 - place
        taken[place] = buckets[b][0]
    return seeds, taken


def build_index(history: DataFrame, id: str = "doc_id", text: str = "text") -> DigestIndex:
    """Index the distinct texts of ``history``; of equal texts the largest id stays.

    A null text counts as empty; other columns are ignored.
    """
    known = cut_lineage(
        history.groupBy(_digest(F.col(text)).alias("digest")).agg(
            F.max(id).alias("winner"), F.count(F.lit(1)).alias("size")
        ),
        "digests",
    )
    blocks = max(1, math.ceil(known.count() / DIGESTS_PER_BLOCK))
    kind = history.schema[id].dataType.simpleString()

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        seeds, taken = perfect_hash(rows["hash"].to_numpy())
        slots = [
            None if at < 0 else {"digest": d, "winner": None if pd.isna(w) else w, "size": n}
            for at in taken
            for d, w, n in [(rows["digest"].iat[at], rows["winner"].iat[at], rows["size"].iat[at])]
        ]
        return pd.DataFrame({"block": [rows["block"].iat[0]], "seeds": [seeds], "slots": [slots]})

    table = (
        known.withColumn("hash", F.xxhash64("digest"))
        .withColumn("block", _block(F.col("digest"), blocks))
        .groupBy("block")
        .applyInPandas(
            build, f"block long, seeds array<long>, slots array<struct<digest: binary, winner: {kind}, size: long>>"
        )
    )
    return DigestIndex(cut_lineage(table, "digest-index"), blocks)


def _block(digest: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), digest), F.lit(blocks).cast("long"))


def resolve(docs: DataFrame, index: DigestIndex, id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row of ``docs``: which row of its text stays.

    Columns: ``id``; ``keep_id``, the id that stays; ``group_size``, the equal
    texts known to the index, or among ``docs`` if the index lacks the text;
    ``kept``, true for one row per text at most; ``text_sha256``.  A null text
    counts as empty.  Of rows equal in id and text one is kept.  An id that is
    null only stays if all ids of its group are.
    """
    digests = docs.select(F.col(id).alias("id"), _digest(F.col(text)).alias("digest"))
    joined = digests.withColumn("block", _block(F.col("digest"), index.blocks)).join(index.table, "block", "left")
    seed = F.get("seeds", F.pmod(F.xxhash64("digest"), F.size("seeds").cast("long")).cast("int"))
    hashed = F.pmod(F.xxhash64("digest", seed), F.size("slots").cast("long"))
    slot = F.get("slots", F.when(seed < 0, -1 - seed).otherwise(hashed).cast("int"))
    found = cut_lineage(
        joined.select("id", "digest", slot.alias("slot")).select(
            "id", "digest", F.when(F.col("slot.digest") == F.col("digest"), F.col("slot")).alias("slot")
        ),
        "lookups",
    )
    fresh = found.where("slot is null")
    groups = fresh.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    resolved = (
        found.where("slot is not null")
        .select("id", "digest", F.col("slot.winner").alias("keep_id"), F.col("slot.size").alias("group_size"))
        .unionByName(fresh.select("id", "digest").join(groups, "digest"))
    )
    # Repeats of one row are numbered; all other rows are alone in their group.
    copies = resolved.groupBy("digest", "id", "keep_id", "group_size").agg(F.count(F.lit(1)).alias("rows"))
    rows = copies.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("copy"))
    return rows.select(
        F.col("id").alias(id),
        "keep_id",
        "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def repeated_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the row that stays of those with the same text."""
    docs = read_table(spark, root, "documents")
    return resolve(docs, build_index(docs))
