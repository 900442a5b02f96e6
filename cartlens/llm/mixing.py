"""Interleaving of sources so that every stretch of a corpus has the target weights.

Each source's documents are laid end to end and cut into blocks of equal size.
With target weight ``w``, block ``j`` of a source may be placed from slot
``j / w`` on and must be placed by slot ``(j + 1) / w``.  Filling every slot
with the released block of the earliest deadline meets all deadlines, so after
any number of slots each source is less than one block away from its share.

Weights are rounded to whole blocks per cycle, which makes the schedule
periodic: one cycle is planned once, and every block finds its slot by a join.
Sources of any size are numbered in salted parts, never in one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.sources.tables import read_table

BLOCK_BYTES = 1 << 16
# Slots in a cycle: weights are exact to one part in so many.
CYCLE_SLOTS = 4096

# Without given weights, a source weighs the size of its text to this power: small sources come up more often
# than by their size alone, and large ones less.
SIZE_POWER = 0.7


def block_counts(weights: Mapping[str, float], slots: int = CYCLE_SLOTS) -> dict[str, int]:
    """Blocks of each source per cycle: proportional to the weights, at least one each, ``slots`` in all.

    There are more slots if there are more sources than slots.
    """
    total = sum(weights.values())
    slots = max(slots, len(weights))
    spare = slots - len(weights)
    shares = {s: spare * w / total if total else 0.0 for s, w in weights.items()}
    counts = {s: 1 + int(x) for s, x in shares.items()}
    by_rest = sorted(shares, key=lambda s: int(shares[s]) - shares[s])
    for s in by_rest[: slots - sum(counts.values())]:
        counts[s] += 1
    return counts


def cycle_schedule(counts: Mapping[str, int]) -> dict[str, list[int]]:
    """The slots of each source's blocks in one cycle; a slot goes to the released block of the earliest deadline."""
    slots = sum(counts.values())
    names, sizes = list(counts), list(counts.values())
    waiting = [(0, k) for k in range(len(names))]  # the slot that releases each source's next block
    ready: list[tuple[int, int]] = []  # the deadlines of released blocks
    placed: dict[str, list[int]] = {name: [] for name in names}
    for slot in range(slots):
        while waiting and waiting[0][0] <= slot:
            _, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(len(placed[names[k]]) + 1) * slots // sizes[k]), k))
        _, k = heapq.heappop(ready)
        placed[names[k]].append(slot)
        if len(placed[names[k]]) < sizes[k]:
            heapq.heappush(waiting, (len(placed[names[k]]) * slots // sizes[k], k))
    return placed


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    block_bytes: int = BLOCK_BYTES,
    cycle_slots: int = CYCLE_SLOTS,
) -> DataFrame:
    """Every row of ``docs`` with ``block``, ``slot`` and ``place``; ordered by the last two, the sources are mixed.

    ``block`` numbers the source's blocks, ``slot`` is the block's slot in the
    mix and ``place`` the row's first byte within its source.  Reads ``doc_id``,
    ``text`` and ``source``; columns of the new names are replaced.  Without
    ``weights`` each source weighs the bytes of its text to the power of
    ``SIZE_POWER``.  A source that runs out earlier than others leaves its slots
    empty, and one that has no weight comes after all others.  A null source is a source like
    others.  A row counts one byte more than its text, so empty texts have a
    place too.  Nothing is dropped or repeated.
    """
    placed = _placed(docs, weights, block_bytes, cycle_slots)
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("block", "slot", "place")]
    return placed.select(*kept, "block", "slot", "place")


def _placed(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    block_bytes: int = BLOCK_BYTES,
    cycle_slots: int = CYCLE_SLOTS,
) -> DataFrame:
    """``docs`` as the column ``row``, with the columns that :func:`mix_sources` adds."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null")).alias("of"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("tie"),
    )
    rows = rows.withColumn("part", F.pmod("tie", F.lit(parts)))
    sums = rows.groupBy("of", "part").agg(F.sum("size").alias("size"))
    if weights is None:
        weighed = {r["of"]: r["size"] ** SIZE_POWER for r in sums.groupBy("of").agg(F.sum("size").alias("size")).collect()}
    else:
        weighed = {"null" if s is None else f"={s}": w for s, w in weights.items() if w > 0}
    slots = cycle_schedule(block_counts(weighed, cycle_slots))
    cycle = sum(map(len, slots.values()))

    # Every part of a source learns where it starts and which slots of a cycle the source has.
    before = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("of", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    starts = starts.join(spark.createDataFrame(list(slots.items()), "of string, slots array<long>"), "of", "left")

    within = Window.partitionBy("of", "part").orderBy("tie").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("place", F.sum("size").over(within) - F.col("size")).join(starts, ["of", "part"])
    placed = placed.withColumn("place", F.col("place") + F.col("start"))
    placed = placed.withColumn("block", F.floor(F.col("place") / block_bytes))
    turns = F.size("slots")
    slot = F.floor(F.col("block") / turns) * cycle + F.get("slots", (F.col("block") % turns).cast("int"))
    return placed.withColumn("slot", slot)


def in_mixed_order(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """The rows and columns of ``docs``, sorted so that their sources are mixed."""
    return _placed(docs, weights).orderBy(F.asc_nulls_last("slot"), "place").select("row.*")


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a mix of all sources."""
    mixed = mix_sources(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    return mixed.drop("text")
