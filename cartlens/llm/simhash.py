"""SimHash near-duplicates of documents, found by pigeonring filtering.

A document's fingerprint has one bit for each bit of a 64-bit hash: it is set
when more than half of the document's word shingles have it set.  Documents
whose fingerprints differ in at most ``max_bits`` bits are linked, and linked
documents form components.

Pairs are searched between distinct fingerprints only, so copies cost nothing.
The 64 bits form a ring of four 16-bit segments.  If two fingerprints differ in
at most three bits, some segment starts a chain along which the differences
stay within the proportional budget: none in the first segment, at most one
over two, at most two over three.  The first two conditions become an equality
join (one side lists the second segment with each single bit flipped), the
third is checked in the join together with the full distance.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.components import connected
from cartlens.runtime import cut_lineage
from cartlens.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

SEGMENTS = 4
SEGMENT_BITS = 64 // SEGMENTS


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of one text; 0 for a text without words.

    A-Z are lower-cased and words are separated by ASCII white space.  A text
    of fewer words than a shingle counts as one shingle.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    ends = list(itertools.accumulate(len(w) + 1 for w in found))
    starts = [0, *ends]
    joined = b" ".join(found)
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, ends[min(words, len(ends)) - 1 :])],
        dtype="<u8",
    )
    # Each hash becomes 64 bytes of 0 or 1; up to 255 of them add up without carry.
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 255):
        bits = np.unpackbits(hashes[at : at + 255].view(np.uint8), bitorder="little").view(np.uint64)
        ones += np.add.reduce(bits.reshape(-1, 8), axis=0).view(np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """(``id``, ``simhash``) of every row, the fingerprint as a signed long."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "simhash"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(add, f"id {kind}, simhash long")


def _segment(value: Column, k: int) -> Column:
    return F.shiftrightunsigned(value, SEGMENT_BITS * (k % SEGMENTS)).bitwiseAND((1 << SEGMENT_BITS) - 1)


def _key(value: Column, start: int, flip: int = 0) -> Column:
    """The segment at ``start`` and the one after it, the latter with the bits of ``flip`` changed."""
    second = _segment(value, start + 1).bitwiseXOR(F.lit(flip).cast("long"))
    return F.lit(start << 2 * SEGMENT_BITS) + F.shiftleft(_segment(value, start), SEGMENT_BITS) + second


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``simhash``) at most ``max_bits`` apart.

    Exact for up to three bits: the chain argument needs fewer differing bits
    than segments.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be from 0 to {SEGMENTS - 1}")
    value = F.col("simhash")
    stored = prints.select(
        value.alias("b"), F.explode(F.array(*[_key(value, i) for i in range(SEGMENTS)])).alias("key")
    )
    # Of two segments one bit apart, exactly one has an even number of ones: only that side lists its flips.
    probes = []
    for i in range(SEGMENTS):
        flips = F.array(*[_key(value, i, 1 << t) for t in range(SEGMENT_BITS)])
        even = F.bit_count(_segment(value, i + 1)) % 2 == 0
        probes.append(F.when(even, F.concat(F.array(_key(value, i)), flips)).otherwise(F.array(_key(value, i))))
    asked = prints.select(value.alias("a"), F.explode(F.concat(*probes)).alias("key"))
    apart = F.col("a").bitwiseXOR(F.col("b"))
    start = F.shiftrightunsigned(F.col("key"), 2 * SEGMENT_BITS)
    third = F.lit(0)
    for i in range(SEGMENTS):
        three = sum((F.bit_count(_segment(apart, i + k)) for k in range(1, 3)), F.bit_count(_segment(apart, i)))
        third = F.when(start == i, three).otherwise(third)
    pairs = asked.join(stored.withColumnRenamed("key", "stored_key"), (F.col("key") == F.col("stored_key"))
                       & (F.col("a") != F.col("b")) & (F.bit_count(apart) <= max_bits) & (third <= 2))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """(``id``, ``simhash``, ``component``) for every row of ``docs``.

    ``component`` is the smallest id that can be reached over linked
    fingerprints.  A null text counts as empty; texts without words share the
    fingerprint 0, which links like any other.  Repeated rows stay repeated.  A
    row without an id gets a component from the other rows of its group, null
    if none has an id.  Other columns are ignored.
    """
    prints = cut_lineage(fingerprints(docs, id, text, words), "simhash")
    distinct = prints.groupBy("simhash").agg(F.min("id").alias("first"))
    linked = connected(near_pairs(distinct.select("simhash"), max_bits))
    roots = distinct.join(linked.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "first", F.coalesce("component", "simhash").alias("root")
    )
    smallest = roots.groupBy("root").agg(F.min("first").alias("component"))
    groups = roots.join(smallest, "root").select("simhash", "component")
    return prints.join(groups, "simhash").select(F.col("id").alias(id), "simhash", "component")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates: the one with the smallest ``doc_id``.

    Rows are told apart by id and text, so repeated or missing ids are safe; of
    rows equal in both, one stays.
    """
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    keyed = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"))
    groups = near_duplicates(keyed, "key", "row.text", words, max_bits)
    kept = groups.where(F.col("key") == F.col("component")).select("key")
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def simhash_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate component."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
