"""Connected components of a graph given as pairs, by repeated contraction.

Every round each node points to the neighbour (or itself) with the smallest
random rank, and the graph is rewritten over the nodes pointed to.  Ranks are
drawn anew each round, so long chains shrink as fast as stars and the number of
rounds grows with the logarithm of the longest path.  A node's neighbours are
only ever reduced to a minimum, which Spark combines before it shuffles, so a
node with very many neighbours is no heavier than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.runtime import cut_lineage, fresh_dir, remove_written, write_table


def connected(pairs: DataFrame) -> DataFrame:
    """(node, component) for every node of ``pairs`` (columns ``a`` and ``b``, of one type).

    ``component`` is the smallest node that can be reached.  Pairs may repeat,
    come in either direction or join a node to itself; no pairs give no rows.
    """
    spark = pairs.sparkSession
    links_at = fresh_dir(spark, "links")
    write_table(pairs.select("a", "b").where("a is not null and b is not null"), links_at)
    links = spark.read.parquet(links_at)
    hops = []
    while not hops or not links.isEmpty():
        rank = F.xxhash64(F.lit(len(hops)), "b")
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = near.unionByName(near.select("a", F.col("a").alias("b")))
        hop = cut_lineage(near.groupBy(F.col("a").alias("node")).agg(F.min_by("b", F.struct(rank, "b")).alias("next")))
        hops.append(hop)
        fewer = (
            links.join(hop.toDF("a", "to_a"), "a")
            .join(hop.toDF("b", "to_b"), "b")
            .where("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
        )
        fewer_at = fresh_dir(spark, "links")
        write_table(fewer, fewer_at)
        remove_written(spark, links_at)
        links, links_at = spark.read.parquet(fewer_at), fewer_at
    labels = hops[0].withColumnRenamed("next", "label")
    for hop in hops[1:]:
        labels = labels.join(hop.toDF("label", "next"), "label", "left").select(
            "node", F.coalesce("next", "label").alias("label")
        )
    labels = cut_lineage(labels)
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
