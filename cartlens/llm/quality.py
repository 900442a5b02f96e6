"""Document quality: gradient-boosted trees over statistics of the text.

Spark's histogram-based boosting learns from labelled documents.  The trees are
then flattened into arrays, so that scoring walks all trees of a whole batch of
documents at once in numpy.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.runtime import cut_lineage
from cartlens.sources.tables import read_table

# Documents whose score reaches this are predicted to be good.
LEAST_SCORE = 0.3
TREES = 20
DEPTH = 4
# One labelled document in so many is held out of training, by its id's CRC-32.
FOLDS = 5

# Classes of bytes whose shares are features.
BYTE_CLASSES = (
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
    string.whitespace,
    ".,;:!?'\"()-",
    "!",
    "|",
    "#$%&*+/<=>@[\\]^_`{}~",
)
_MEMBER = np.array([[chr(b) in c for b in range(256)] for c in BYTE_CLASSES] + [[b > 127 for b in range(256)]], float)


def text_statistics(text: str | None) -> list[float]:
    """Sizes, byte shares and repetition of one text; a null text counts as empty."""
    data = (text or "").encode()
    shares = _MEMBER @ np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(1, len(data))
    words, lines = data.split(), data.split(b"\n")
    return [
        math.log1p(len(data)),
        math.log1p(len(words)),
        len(data) / max(1, len(words)),
        len(set(words)) / max(1, len(words)),
        len(data) / len(lines),
        len(set(lines)) / len(lines),
        *shares.tolist(),
    ]


def _all_statistics(texts: pd.Series) -> pd.Series:
    return texts.map(text_statistics)


def statistics(text: str) -> Column:
    """The statistics of a text column as one array column."""
    return F.pandas_udf(_all_statistics, "array<double>")(text)


@dataclass(frozen=True)
class FlatTrees:
    """All nodes of all trees in arrays; a leaf leads to itself.

    A document at ``node`` goes on to ``left`` if its ``feature`` is at most
    ``threshold`` and to ``right`` otherwise.  The weighted values of the leaves
    it ends in add up to half the log odds of label 1.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def scores(self, rows: np.ndarray) -> np.ndarray:
        at = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            low = np.take_along_axis(rows, self.feature[at], axis=1) <= self.threshold[at]
            at = np.where(low, self.left[at], self.right[at])
        return 1 / (1 + np.exp(-2 * self.value[at].sum(axis=1)))

    def score(self, features: Column) -> Column:
        """The score of an array column of statistics, from 0 to 1."""

        @F.pandas_udf("double")
        def scored(batch: pd.Series) -> pd.Series:
            return pd.Series(self.scores(np.stack(batch.to_numpy())) if len(batch) else [], dtype=float)

        return scored(features)


def _constant(value: float) -> FlatTrees:
    zero = np.zeros(1, dtype=np.int64)
    return FlatTrees(zero, zero, np.zeros(1), zero, zero, np.array([value]), 0)


def flatten(trees: list, weights: list[float]) -> FlatTrees:
    """The arrays of Spark's fitted regression trees."""
    feature, threshold, left, right, value = nodes = [], [], [], [], []

    def add(node, weight: float) -> int:
        at = len(feature)
        for column, start in zip(nodes, (0, math.inf, at, at, weight * node.prediction())):
            column.append(start)
        if node.subtreeDepth():
            feature[at], threshold[at] = node.split().featureIndex(), node.split().threshold()
            left[at], right[at] = add(node.leftChild(), weight), add(node.rightChild(), weight)
        return at

    roots = [add(tree._call_java("rootNode"), weight) for tree, weight in zip(trees, weights)]
    return FlatTrees(np.array(roots), *map(np.array, nodes), max(tree.depth for tree in trees))


def train(examples: DataFrame, trees: int = TREES, depth: int = DEPTH) -> FlatTrees:
    """Learn from ``features`` and ``label`` (0 or 1; others are ignored).

    Without examples of both labels every document gets the same score: near 1
    or 0 for the only label, 0.5 if there is none.
    """
    examples = cut_lineage(examples.where("label in (0, 1)").select("features", "label"), "examples")
    labels = {row["label"] for row in examples.select("label").distinct().collect()}
    if len(labels) < 2:
        return _constant({(): 0.0, (0,): -3.0, (1,): 3.0}[tuple(labels)])
    rows = examples.select(array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1, cacheNodeIds=False).fit(rows)
    return flatten(model.trees, model.treeWeights)


def held_out(id: Column) -> Column:
    """Whether a row's label is kept from training; rows without an id are used."""
    return F.coalesce(F.crc32(id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def labelled(features: DataFrame, labels: DataFrame) -> DataFrame:
    """The training examples: statistics and quality of documents that are not held out."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return features.join(known.dropna().distinct(), "doc_id").select("features", "label")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(``doc_id``, ``held_out``, ``score``, ``predicted``) for every row of ``docs``.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``doc_id`` and ``quality`` of
    ``labels``.  Only the text decides a score: equal texts score alike, and a
    null text scores as an empty one.
    """
    features = cut_lineage(docs.select("doc_id", statistics("text").alias("features")), "statistics")
    model = train(labelled(features, labels))
    scored = features.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("features")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are predicted to be good, with all columns."""
    features = docs.select("doc_id", statistics("text").alias("features"))
    model = train(labelled(features, labels))
    return docs.where(model.score(statistics("text")) >= LEAST_SCORE)


def document_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
