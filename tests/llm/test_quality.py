"""The quality classifier: held-out accuracy, flattened trees and odd rows."""

import random
import zlib

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from cartlens.llm import quality


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(1)
    # Made-up texts: sentences are good, shouted words with symbols are not.
    words = ["the", "of", "cat", "house", "river", "walks", "slowly"]
    rows, labels = [], []
    for k in range(600):
        good = rng.random() < 0.6
        picked = rng.choices(words, k=rng.randrange(5, 60))
        rows.append((k, " ".join(picked) + "." if good else " ".join(w.upper() + "!#" for w in picked), "x"))
        labels.append((k, int(good)))
    docs = spark.createDataFrame(rows + [(1000, None, "x"), (1001, "", "x"), (None, "a cat", "x")], "doc_id long, text string, features string")
    marks = spark.createDataFrame(labels + [(5, None), (None, 1)], "doc_id long, quality int")
    return docs, marks, dict(labels)


def test_held_out_documents_are_told_apart(tables):
    docs, marks, labels = tables
    found = quality.score_documents(docs, marks).collect()
    assert len(found) == 603
    held = [r for r in found if r["held_out"] and r["doc_id"] in labels]
    assert {r["doc_id"] for r in held} == {k for k in labels if zlib.crc32(str(k).encode()) % 5 == 0}
    assert np.mean([r["predicted"] == labels[r["doc_id"]] for r in held]) > 0.97
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in found)
    empty = [r["score"] for r in found if r["doc_id"] in (1000, 1001)]
    assert empty[0] == empty[1]


def test_flat_trees_score_like_the_model(spark):
    rng = np.random.default_rng(2)
    points = rng.random((400, 3))
    rows = [(p.tolist(), float(p[0] * p[1] > 0.25 or p[2] > 0.8)) for p in points]
    data = spark.createDataFrame(rows, "row array<double>, label double").select(array_to_vector("row").alias("features"), "label")
    model = GBTClassifier(maxIter=5, maxDepth=3, seed=1).fit(data)
    scored = model.transform(data).select(vector_to_array("features").alias("x"), vector_to_array("probability")[1].alias("p")).collect()
    flat = quality.flatten(model.trees, model.treeWeights)
    assert np.allclose(flat.scores(np.array([r["x"] for r in scored])), [r["p"] for r in scored])


def test_labels_of_one_kind_or_none(tables):
    docs, marks, _ = tables
    scores = lambda labels: {round(r["score"], 3) for r in quality.score_documents(docs.limit(20), labels).collect()}
    assert scores(marks.limit(0)) == {0.5}
    assert len(scores(marks.where("quality = 1"))) == 1
    assert quality.score_documents(docs.limit(0), marks).count() == 0


def test_filter_keeps_columns_and_good_rows(tables):
    docs, marks, labels = tables
    kept = quality.keep_good(docs.where("doc_id < 600"), marks)
    assert kept.columns == docs.columns
    found = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert len(found ^ {k for k, good in labels.items() if good}) <= 6
    assert kept.where(F.col("features") != "x").count() == 0
