"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of each row's hash.  It starts with
one bucket, and only buckets over the byte limit are split, on one more bit,
until every shard fits.  Splits are worked out on sums per hash prefix, a few
thousand of them per oversized bucket, never on rows.

The first 32 bits come from the row's key, so a key leads to its shard or, if it
has more rows than fit, to the few shards below its prefix.  The other 32 bits
tell the rows of one key apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.runtime import cut_lineage
from cartlens.sources.tables import read_table

SHARD_BYTES = 64 << 20
HASH_BITS = 64
# Bits by which buckets over the limit are looked at more closely in one pass.
PASS_BITS = 8


def _prefix(code: Column, bits: int | Column) -> Column:
    """The leading bits of a 64-bit code as a number (0 bits give 0)."""
    return F.when(F.lit(bits) == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", code, (F.lit(HASH_BITS) - F.lit(bits)).cast("int"))
    )


def directory(rows: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """(``depth``, ``prefix``, ``bytes``, ``rows``) of every shard for ``rows`` (``code``, ``bytes``).

    The prefixes are disjoint and cover all rows.  A shard over the limit holds
    a single row, or rows that agree in all 64 bits.
    """
    whole = rows.select(F.lit(0).alias("depth"), F.lit(0).cast("long").alias("prefix"), "bytes")
    large = whole.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    shards = []
    open_ = (F.col("bytes") > limit) & (F.col("rows") > 1)
    for depth in range(0, HASH_BITS, PASS_BITS):
        large = cut_lineage(large, "buckets")
        shards.append(large.where(~open_))
        large = large.where(open_)
        if large.isEmpty():
            break
        end = depth + PASS_BITS
        below = rows.withColumn("above", _prefix(F.col("code"), depth)).join(
            large.select(F.col("prefix").alias("above")), "above", "left_semi"
        )
        cells = below.groupBy(_prefix(F.col("code"), end).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows")
        )
        # Every cell counts towards the buckets it would lie in at each depth of this pass.
        at = F.explode(F.sequence(F.lit(depth + 1), F.lit(end))).alias("depth")
        sums = cells.select(at, "cell", "bytes", "rows").select(
            "depth", F.expr(f"shiftright(cell, {end} - depth)").alias("prefix"), "bytes", "rows"
        )
        sums = cut_lineage(sums.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")), "buckets")
        # A bucket exists if the one above it had to be split.
        split = sums.where(open_).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("above"))
        split = split.unionByName(large.select(F.lit(depth + 1).alias("depth"), F.col("prefix").alias("above")))
        exists = sums.withColumn("above", F.shiftright("prefix", 1)).join(split, ["depth", "above"], "left_semi").drop("above")
        shards.append(exists.where(~open_ & (F.col("depth") < end)))
        large = exists.where(F.col("depth") == end)
    else:
        shards.append(large)
    found = shards[0]
    for more in shards[1:]:
        found = found.unionByName(more)
    return cut_lineage(found, "directory")


def assign_shards(docs: DataFrame, id: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """(``id``, ``bytes``, ``shard``, ``depth``) for every row of ``docs``.

    ``shard`` is the bit string of the shard's hash prefix, empty if one shard
    holds everything.  ``bytes`` is the size of the text, 0 for null.  Rows
    without an id are spread like others; other columns are ignored.
    """
    high = F.shiftleft(F.xxhash64(id), 32)
    # Counted once and written, so that the low bits of a row never change.
    low = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 32)
    rows = cut_lineage(
        docs.select(
            F.col(id).alias("id"),
            F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"),
            high.bitwiseOR(low).alias("code"),
        ),
        "codes",
    )
    shards = directory(rows, limit)
    depths = [r["depth"] for r in shards.select("depth").distinct().orderBy("depth").collect()]
    # A row lies in the one shard whose prefix it has, at one of the depths in use (64 at most).
    keys = F.array(*[F.struct(F.lit(d).alias("depth"), _prefix(F.col("code"), d).alias("prefix")) for d in depths])
    found = rows.select("id", "bytes", F.explode(keys).alias("key")).select("id", "bytes", "key.*") if depths else (
        rows.select("id", "bytes", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("prefix"))
    )
    name = F.when(F.col("depth") == 0, "").otherwise(F.expr("right(lpad(bin(prefix), 64, '0'), depth)"))
    return found.join(shards.select("depth", "prefix"), ["depth", "prefix"]).select(
        F.col("id").alias(id), "bytes", name.alias("shard"), "depth"
    )


def document_shards_job(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, with at most 64 MB of text in each."""
    return assign_shards(read_table(spark, root, "documents"))
