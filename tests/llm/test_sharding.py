"""Extendible hashing: disjoint shards within the limit that cover every row."""

import random

import pytest
from pyspark.sql import functions as F

from cartlens.llm import sharding


@pytest.mark.parametrize("limit", [10**9, 20_000, 300])
def test_shards_fit_and_cover_all_rows(spark, limit):
    rng = random.Random(1)
    # Half of the rows share one key, and one text is over every small limit.
    rows = [(0 if k % 2 else k, "x" * rng.randrange(200), "d") for k in range(2000)]
    rows += [(None, None, "d"), (None, "", "d"), (9000, "y" * 30_000, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, depth string")
    found = sharding.assign_shards(docs, limit=limit)
    assert sorted((r["doc_id"] or -1, r["bytes"]) for r in found.collect()) == sorted((k or -1 if k != 0 else -1, len(t or "")) for k, t, _ in rows)
    shards = found.groupBy("shard").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")).collect()
    assert all(r["bytes"] <= limit or r["rows"] == 1 for r in shards)
    names = sorted(r["shard"] for r in shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert (len(names) == 1) == (limit == 10**9)


def test_only_buckets_over_the_limit_are_split(spark):
    codes = [(k << 56) - (1 << 64 if k >= 128 else 0) for k in (0, 1, 2, 3, 200)]
    rows = spark.createDataFrame([(code, 10) for code in codes], "code long, bytes long")
    found = {(r["depth"], r["prefix"], r["rows"]) for r in sharding.directory(rows, 20).collect()}
    assert found == {(1, 1, 1), (7, 0, 2), (7, 1, 2)}


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.assign_shards(docs).count() == 0
