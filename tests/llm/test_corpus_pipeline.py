"""The corpus pipeline end to end: what each stage keeps, and its columns."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartlens.runtime import cut_lineage
from cartlens.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_pass_documents_on(spark, folder, request):
    root = request.getfixturevalue({"sf0.001": "sf0001", "odd": "odd"}[folder])
    docs = read_table(spark, root, "documents")
    columns, counts = docs.dtypes, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = cut_lineage(stage(spark, docs, root), name)
        if name != "packing":
            assert docs.dtypes == columns, name
            counts.append(docs.count())
    assert counts == sorted(counts, reverse=True)
    assert counts[0] > counts[1] and counts[3] == counts[4] > 0.5 * counts[0]
    packed = docs.groupBy("sequence_id").agg({"length": "sum"})
    assert packed.where("`sum(length)` > 1024").count() == 0


def test_no_documents(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
    assert docs.count() == 0


def test_first_sequences_have_the_shares_of_the_sources(spark, sf0001):
    rng = random.Random(5)
    # Made-up documents, stored one source after the other.
    text = lambda: " ".join(str(rng.randrange(1000)) for _ in range(rng.randrange(200, 1200)))
    rows = [(k, "a" if k < 600 else "b", text()) for k in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    packed = corpus_pipeline.pack(spark, docs, sf0001)
    first = packed.select("sequence_id").distinct().orderBy("sequence_id").limit(200)
    found = packed.join(first, "sequence_id").agg(F.sum(F.when(F.col("doc_id") < 600, F.col("length"))) / F.sum("length"))
    assert 0.35 < found.first()[0] < 0.65
