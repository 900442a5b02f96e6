"""Compression of vectors to a few bytes, by codebooks for their parts.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in that part's codebook.  Components are whole numbers, and few
distinct ones occur in each dimension.  So a block of vectors is stored as one
dictionary of values per dimension and the vectors' places in them.  In every round,
the squared differences of all dictionary values to all entries are tabulated once;
the distances of the vectors are sums of table rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.runtime import cut_lineage
from cartlens.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Components are stored as whole numbers of 1/4096.
SCALE = 4096
# Vectors that share their dictionaries; a place in one fits 16 bits.
BLOCK_VECTORS = 4096


def usable(vectors: DataFrame, vector: str, parts: int) -> DataFrame:
    """Rows whose vector has only finite components and as many as the first such row by ``id``, in ``parts`` equal parts.

    Components so large that squared distances might not fit a long are not usable either.
    """
    size = F.size(vector)
    largest = F.sqrt(F.lit(2.0**61) / size) / SCALE
    fits = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < largest))
    good = vectors.where((size > 0) & (size % parts == 0)).where(fits)
    first = good.orderBy(F.col("id").asc_nulls_last(), vector).select(size).first()
    return good.where(size == (first[0] if first else 0))


def vector_blocks(vectors: DataFrame, id: str, label: str) -> DataFrame:
    """Blocks of up to ``BLOCK_VECTORS`` rows of ``vectors`` (``id``, ``label``, ``vector``).

    ``values`` holds the distinct components of all dimensions, one dimension after the
    other with ``sizes`` of them each; ``places`` says which of them each vector has.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                ids, labels, lists = batch.slice(at, BLOCK_VECTORS).columns
                numbers = np.floor(lists.flatten().to_numpy().astype(np.float64) * SCALE).astype(np.int64)
                found = [np.unique(c, return_inverse=True) for c in numbers.reshape(len(ids), -1).T]
                values = np.concatenate([v for v, _ in found])
                places = np.stack([p for _, p in found]).astype("<u2")
                one = lambda a: pa.ListArray.from_arrays([0, len(a)], a)
                yield pa.RecordBatch.from_arrays(
                    [
                        one(ids),
                        one(labels),
                        one(pa.array([len(v) for v, _ in found], pa.int32())),
                        one(pa.array(values)),
                        pa.array([places.tobytes()]),
                    ],
                    names=["ids", "labels", "sizes", "values", "places"],
                )

    return vectors.mapInArrow(encode, f"ids array<{id}>, labels array<{label}>, sizes array<int>, values array<long>, places binary")


def nearest(sizes: np.ndarray, values: np.ndarray, places: bytes, books: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each vector's nearest entry and squared distance for every part, and the vectors themselves.

    ``books`` has the shape (parts, entries, dimensions of a part).  Of equally near
    entries, the first is taken.  Vectors are the columns of all three results.
    """
    parts, _, width = books.shape
    at = np.frombuffer(places, dtype="<u2").reshape(len(sizes), -1) + (np.cumsum(sizes) - sizes)[:, None]
    entries = np.moveaxis(books, 1, 2).reshape(len(sizes), -1)
    squares = np.square(values[:, None] - np.repeat(entries, sizes, axis=0))
    codes, errors = np.empty((parts, at.shape[1]), np.uint8), np.empty((parts, at.shape[1]), np.int64)
    for part in range(parts):
        apart = squares[at[part * width]]
        for dimension in range(part * width + 1, (part + 1) * width):
            apart += squares[at[dimension]]
        codes[part], errors[part] = apart.argmin(axis=1), apart.min(axis=1)
    return codes, errors, values[at]


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, bytes, pa.RecordBatch]]:
    """``sizes``, ``values`` and ``places`` of each stored block, with its row."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            sizes, values = (row.column(name).flatten().to_numpy() for name in ("sizes", "values"))
            yield sizes, values, row.column("places")[0].as_py(), row


def improved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with every entry moved to the rounded-down mean of the parts nearest to it; unused ones stay."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for sizes, values, places, _ in blocks_of(batches):
            codes, _, vectors = nearest(sizes, values, places, books)
            for part in range(parts):
                # Sums of a block are exact as doubles, whose products are quick.
                chosen = (codes[part] == np.arange(entries)[:, None]).astype(np.float64)
                total[part] += (chosen @ vectors[part * width : (part + 1) * width].T).astype(np.int64)
                count[part] += np.bincount(codes[part], minlength=entries)
        place = np.flatnonzero(np.repeat(count.ravel(), width))
        yield pa.RecordBatch.from_arrays(
            [pa.array(place), pa.array(total.ravel()[place]), pa.array(np.repeat(count.ravel(), width)[place])],
            names=["place", "total", "count"],
        )

    found = blocks.select("sizes", "values", "places").mapInArrow(sums, "place long, total long, count long")
    wide = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "count")]
    # One row per component of an entry.
    moved = books.copy().ravel()
    for place, total, count in found.groupBy("place").agg(*wide).collect():
        moved[place] = int(total) // int(count)
    return moved.reshape(books.shape)


def compress(
    vectors: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """(``id``, ``label``, ``code``, ``error``) for every usable vector, and the codebooks.

    ``code`` has one byte per part, the number of its nearest entry, and ``error`` is
    the squared distance of the vector to its entries.  The codebooks have the shape
    (parts, entries, dimensions of a part), start as the vectors of the smallest ids
    and move to the means of their parts in each of ``rounds`` rounds.

    Vectors that are null or empty, hold a null or non-finite component, or differ in
    length from the first are left out.  Fewer vectors than ``entries`` give smaller
    codebooks, and none gives an empty result.  Repeated rows stay; rows without an id
    come last when the codebooks start.  Other columns are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must be from 1 to 256")
    rows = vectors.select(F.col(id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    kinds = [rows.schema[c].dataType.simpleString() for c in ("id", "label")]
    rows = usable(rows, "vector", parts)
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = np.array([[math.floor(SCALE * x) for x in r[0]] for r in first], np.int64).reshape(len(first), parts, -1 if first else 0)
    books = np.moveaxis(start, 1, 0)
    blocks = cut_lineage(vector_blocks(rows, *kinds), "vector-blocks")
    for _ in range(rounds if first else 0):
        books = improved(blocks, books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sizes, values, places, row in blocks_of(batches):
            codes, errors, _ = nearest(sizes, values, places, books)
            code = pa.array([c.tobytes() for c in codes.T], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [row.column("ids").flatten(), row.column("labels").flatten(), code, pa.array(errors.sum(axis=0))],
                names=["id", "label", "code", "error"],
            )

    codes = blocks.mapInArrow(coded, f"id {kinds[0]}, label {kinds[1]}, code binary, error long")
    return codes.select(F.col("id").alias(id), F.col("label").alias(label), "code", "error"), books


def vector_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """The code of every embedding, with its own error and that of its label, and a digest of the codebooks."""
    codes, books = compress(read_table(spark, root, "embeddings"))
    codes = cut_lineage(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
