"""Graph algorithms over edge DataFrames, iterated as Spark jobs.

Both algorithms keep the graph in DataFrames (one row per node or edge) and
run each round as joins and aggregations, so the graph never has to fit on one
machine.  Rounds write their state to the shared work folder, which cuts the
lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.components import connected
from cartlens.runtime import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node id reachable from each node."""
    return connected(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))


def weighted_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    max_rounds: int = 1000,
    rounds_per_job: int = 5,
) -> DataFrame:
    """(node, score) of damped random-walk ranking on an undirected weighted graph.

    score(i) = (1 - d) / n + d * sum_j score(j) * w(i, j) / W(j), where W(j) is
    the total weight of j's links; scores sum to 1.  Rounds start from the walk's
    own stationary shares W(i) / sum W, which is already close.  On undirected
    links the walk's eigenvalues are real, so Chebyshev's method applies: each
    round also uses the scores before the last ones and gains as much as three
    or four plain rounds.  Rounds are chained ``rounds_per_job`` at a time into one
    job that writes the scores of its last two rounds to the shared work folder (so
    lineage never grows past one job); iteration stops once no score moved by more
    than ``tolerance`` of its value in the last round.

    The transition table is hash-partitioned by target node once and kept, so
    summing each node's incoming shares needs no shuffle when Spark finds the
    score table (one row per node) small enough to broadcast.
    """
    arcs = edges.select("src", "dst", "weight").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    )
    strength = cut_lineage(arcs.groupBy("src").agg(F.sum("weight").alias("__w")))
    totals = strength.agg(F.count(F.lit(1)).alias("n"), F.sum("__w").alias("w")).first()
    n = totals["n"]
    if n == 0:
        return strength.select(F.col("src").alias("node"), F.lit(None).cast("double").alias("score"))
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = arcs.join(strength, "src", "inner").select("src", "dst", (F.col("weight") / F.col("__w")).alias("p"), F.lit(0.0).alias("own"))
    # One more row per node hands its own last scores on to the next round.
    own = strength.select("src", F.col("src").alias("dst"), F.lit(0.0).alias("p"), F.lit(1.0).alias("own"))
    transitions = cut_lineage(shares.unionByName(own)).repartition(partitions, "dst").persist(StorageLevel.MEMORY_AND_DISK)
    base = (1.0 - damping) / n

    def step(scores: DataFrame, pull: float) -> DataFrame:
        moved = pull * damping * F.col("score") * F.col("p") + (1.0 - pull) * F.col("before") * F.col("own")
        return (
            transitions.join(scores.withColumnRenamed("node", "src"), "src", "inner")
            .groupBy(F.col("dst").alias("node"))
            .agg((F.lit(pull * base) + F.sum(moved)).alias("score"), F.sum(F.col("score") * F.col("own")).alias("before"))
        )

    start = F.lit(base) + F.lit(damping) * F.col("__w") / F.lit(float(totals["w"]))
    scores = cut_lineage(strength.select(F.col("src").alias("node"), start.alias("score"), F.lit(0.0).alias("before")))
    try:
        for done in range(0, max_rounds, rounds_per_job):
            for number in range(done, done + rounds_per_job):
                pull = 1.0 if number == 0 else 1.0 / (1.0 - damping**2 * pull / (2.0 if number == 1 else 4.0))
                scores = step(scores, pull)
            scores = cut_lineage(scores)
            moving = F.abs(F.col("score") - F.col("before")) > tolerance * F.abs("score")
            if scores.where(moving).isEmpty():
                return scores.select("node", "score")
    finally:
        transitions.unpersist()
    raise RuntimeError(f"scores did not settle in {max_rounds} rounds")
