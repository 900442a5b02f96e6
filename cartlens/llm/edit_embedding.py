"""Document fingerprints that keep edit distance, by a randomised embedding.

A random walk reads a text character by character.  At every step it writes
down the character it stands on, and shared random bits for (step, character)
decide whether it moves on.  Two texts walk alike up to an edit and soon fall
into step again after it, so a small edit distance becomes a small Hamming
distance between what they wrote.

A fingerprint samples what was written: the first steps fully and each further
doubling of the length by as many steps, so it grows with the logarithm of the
text.  Likeness weighs each sample by the steps it stands for.

Near texts are found by bands of sampled characters that both share, and then
verified by the likeness of their whole fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.components import connected
from cartlens.runtime import cut_lineage
from cartlens.sources.tables import read_table

# Steps sampled in each doubling of the walk.
SAMPLES = 64
# The walk ends after this many steps per character; on average it needs two.
STEPS_PER_CHAR = 3
# Characters fall into this many classes (a prime, so neighbouring letters differ).
CLASSES = 251
# The random bits repeat after so many steps.
PERIOD = 1024
SEED = 20
# Texts are embedded in groups of about this many characters.
CHUNK_CHARS = 1 << 24

# Of two texts at the least likeness, 98 % share a band.
BANDS = 24
BAND_SAMPLES = 8
LEAST_LIKENESS = 0.8

# One printable character per sampled class; "-" stands for the end of the text.
ALPHABET = np.frombuffer(b"-0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz_", np.uint8)


def _random(count: int, stream: int) -> np.ndarray:
    return np.random.PCG64([SEED, stream]).random_raw(count)


# Row: step, column: class of the character; 0, the end of a text, never moves.
MOVES = (_random(PERIOD * (CLASSES + 1), 0) >> np.uint64(63)).astype(np.int64).reshape(PERIOD, CLASSES + 1)
MOVES[:, 0] = 0
SYMBOLS = ALPHABET[np.concatenate([[0], 1 + np.arange(CLASSES) % (len(ALPHABET) - 1)])]


def sampled_steps(steps: int) -> tuple[np.ndarray, np.ndarray]:
    """The steps below ``steps`` that are sampled, in order, and how many steps each stands for."""
    places, weights = [np.arange(SAMPLES)], [np.ones(SAMPLES)]
    start = SAMPLES
    while start < steps:
        # One step at random out of each of equal stretches.
        stretch = start // SAMPLES
        places.append(start + np.arange(SAMPLES) * stretch + (_random(SAMPLES, start) % np.uint64(stretch)).astype(np.int64))
        weights.append(np.full(SAMPLES, float(stretch)))
        start *= 2
    return np.concatenate(places), np.concatenate(weights)


def embed(texts: list[str]) -> list[bytes]:
    """The fingerprint of each text, walking all of them at the same time."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")
    steps = STEPS_PER_CHAR * sizes[order]
    data = np.zeros(int(sizes.sum()) + len(texts), dtype=np.uint8)
    at = np.zeros(len(texts), dtype=np.int64)  # each text is followed by a 0
    end = 0
    for k, text in enumerate(order.tolist()):
        at[k] = end
        codes = np.frombuffer(texts[text].encode("utf-32-le", "surrogatepass"), "<u4")
        data[end : end + len(codes)] = codes % CLASSES + 1
        end += len(codes) + 1
    places, _ = sampled_steps(int(steps[0]) if len(steps) else 0)
    prints = np.full((len(texts), len(places)), SYMBOLS[0], dtype=np.uint8)
    sample, sampled = 0, [*places.tolist(), -1]
    # The texts still walking come first, as the longest do.
    walking = np.searchsorted(-steps, -np.arange(int(steps[0]) if len(steps) else 0), side="left").tolist()
    for step, count in enumerate(walking):
        here = at[:count]
        seen = data.take(here)
        if step == sampled[sample]:
            prints[:count, sample] = SYMBOLS[seen]
            sample += 1
        here += MOVES[step % PERIOD].take(seen)
    out: list[bytes] = [b""] * len(texts)
    widths = [len(sampled_steps(s)[0]) for s in (1 << np.arange(48)).tolist()]
    for k, text in enumerate(order.tolist()):
        out[text] = prints[k, : widths[max(0, int(steps[k]) - 1).bit_length()]].tobytes()
    return out


def likeness(a: bytes, b: bytes) -> float:
    """The share of steps at which two fingerprints agree, of those that either text reached; from 0 to 1."""
    width = max(len(a), len(b))
    x, y = (np.frombuffer(p.ljust(width, b"-"), np.uint8) for p in (a, b))
    weights = _WEIGHTS[:width] * ((x != ALPHABET[0]) | (y != ALPHABET[0]))
    total = weights.sum()
    return float(weights[x == y].sum() / total) if total else 1.0


_WEIGHTS = sampled_steps(1 << 40)[1]


def in_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of all rows, cut into runs of descending ``doc_id``.

    A run lies in one partition, in order, and ends with a copy of the next
    run's first row, marked by ``edge``; after the last run comes the first one.
    Rows of one id are ordered by a hash of their text; rows without an id come
    last.  Each text is shuffled once.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = 4 * partitions
    bounds = docs.approxQuantile("doc_id", [k / runs for k in range(1, runs)], 0.25 / runs)
    cuts = F.array(*[F.lit(int(b)) for b in sorted(set(bounds))]).cast("array<long>")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        F.size(F.filter(cuts, lambda b: b < F.col("doc_id"))).alias("run"),
        "doc_id",
        F.xxhash64("text").alias("tie"),
        "text",
    )
    first = F.max_by(F.struct("doc_id", "tie", "text"), F.struct(F.col("doc_id").isNotNull(), "doc_id", "tie"))
    heads = rows.groupBy("run").agg(first.alias("head"))
    # One row per run, so a window over all of them is small.
    order = Window.orderBy("run")
    last = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.lead("run").over(order), F.min("run").over(last))
    edges = heads.select(before.alias("run"), "head.*", F.lit(True).alias("edge"))
    return (
        rows.withColumn("edge", F.lit(False))
        .unionByName(edges)
        .repartition(partitions, "run")
        .sortWithinPartitions("run", "edge", F.desc_nulls_last("doc_id"), F.desc("tie"))
        .select("doc_id", "text", "edge")
    )


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def _compare(rows: list[tuple[int | None, str, bool]]) -> pa.RecordBatch:
    """One output row for each of ``rows`` but the last and the edges."""
    at = [k for k, (_, _, edge) in enumerate(rows[:-1]) if not edge]
    changed = [edited(rows[k][1], rows[k + 1][1]) for k in at]
    prints = embed([text for _, text, _ in rows] + changed)
    changed_prints = prints[len(rows) :]
    columns = {
        "doc_id": pa.array([rows[k][0] for k in at], pa.int64()),
        "n_chars": pa.array([len(rows[k][1]) for k in at], pa.int64()),
        "edited_sha256": pa.array([sha256(text.encode()).hexdigest() for text in changed], pa.string()),
        "fingerprint": pa.array([prints[k].decode() for k in at], pa.string()),
        "edited_fingerprint": pa.array([p.decode() for p in changed_prints], pa.string()),
        "near_edited": pa.array([likeness(prints[k], p) for k, p in zip(at, changed_prints)], pa.float64()),
        "near_next": pa.array([likeness(prints[k], prints[k + 1]) for k in at], pa.float64()),
    }
    return pa.RecordBatch.from_pydict(columns)


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint every row's text, an edited version of it and the next row's text, and compare them.

    Rows follow each other by descending ``doc_id``, and the first follows the
    last.  The edited version has its last third replaced by the start of the
    next text.  A null text counts as empty; two empty texts have likeness 1.
    Other columns are ignored.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                rows.append(row)
                size += len(row[1])
                if size > CHUNK_CHARS:
                    yield _compare(rows)
                    rows, size = rows[-1:], len(row[1])
        if len(rows) > 1:
            yield _compare(rows)

    return in_runs(docs).mapInArrow(
        walk,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def _likenesses(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([likeness(x.encode(), y.encode()) for x, y in zip(a, b)], dtype=float)


def band_picks(width: int) -> np.ndarray:
    """The samples that each band looks at, for fingerprints of ``width`` characters; a row per band.

    A sample is picked as often as it weighs in the likeness, so two texts agree on a
    pick about as often as they are alike.  Most texts have ended in the last doubling,
    which is left out.
    """
    weights = _WEIGHTS[: max(SAMPLES, width - SAMPLES)]
    at = _random(BANDS * BAND_SAMPLES, width) / 2.0**64 * weights.sum()
    return np.minimum(np.searchsorted(np.cumsum(weights), at, side="right"), len(weights) - 1).reshape(BANDS, BAND_SAMPLES)


def _bands(prints: pd.Series) -> pd.Series:
    """The hashed bands of each fingerprint, for its own width and for the next one, where slightly longer texts are."""
    out = []
    for value in prints:
        own = np.frombuffer(value.encode().ljust(len(value) + SAMPLES, b"-"), np.uint8)
        found = []
        for width in (len(value), len(value) + SAMPLES):
            picked = own[_band_picks(width)]
            # Bands that mostly lie behind the end of the text would bring all short texts together.
            for band in np.flatnonzero((picked != ALPHABET[0]).sum(axis=1) * 2 > BAND_SAMPLES).tolist():
                found.append(xxhash.xxh64_intdigest(picked[band].tobytes(), width * BANDS + band) - (1 << 63))
        out.append(found)
    return pd.Series(out)


_band_picks = lru_cache(maxsize=128)(band_picks)


def near_texts(prints: DataFrame, least: float = LEAST_LIKENESS) -> DataFrame:
    """(``fingerprint``, ``group``): groups of distinct fingerprints linked by a likeness of at least ``least``.

    Fingerprints that agree on all samples of a band are candidates.  The first of a
    band is compared with all others, then the first of those that are unlike it with
    the rest, until each is like another or left alone.  Groups carry the smallest
    fingerprint that can be reached.  One that several rows have is a group too; all
    others without a link are left out.
    """
    distinct = prints.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("rows"))
    rest = distinct.select("fingerprint", F.explode(F.pandas_udf(_bands, "array<long>")("fingerprint")).alias("band"))
    rest = cut_lineage(rest, "print-bands")
    close = [distinct.where("rows > 1").select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b"))]
    while True:
        first = rest.groupBy("band").agg(F.min("fingerprint").alias("first"), F.count(F.lit(1)).alias("size"))
        pairs = rest.join(first.where("size > 1"), "band").where("fingerprint != first")
        like = F.pandas_udf(_likenesses, "double")("first", "fingerprint")
        compared = cut_lineage(pairs.select("band", "fingerprint", "first", like.alias("likeness")), "compared-prints")
        if compared.isEmpty():
            break
        close.append(compared.where(F.col("likeness") >= least).select(F.col("first").alias("a"), F.col("fingerprint").alias("b")))
        rest = compared.where(F.col("likeness") < least).select("fingerprint", "band")
    return connected(reduce(DataFrame.unionByName, close)).toDF("fingerprint", "group")


def edit_likeness_job(spark: SparkSession, root: str) -> DataFrame:
    """How alike the fingerprints of all documents, their edited versions and their neighbours are."""
    return edit_likeness(read_table(spark, root, "documents"))
