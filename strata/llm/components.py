"""Connected components of a link table, with all state in written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """Components of undirected ``links`` (a, b: long node numbers): one row (node, component) per node.

    Every round points each node to the neighbour, or itself, that comes first in an order drawn for
    the round, and contracts the links; the number of links falls by a constant factor, so the rounds
    grow with the logarithm of the longest chain.  A node with very many links is only ever reduced
    to a minimum or joined, never gathered.
    """
    spark = links.sparkSession
    parents: list[DataFrame] = []
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long"))
    while True:
        table = scratch_path(spark, "links")
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().write.parquet(table)
        links = spark.read.parquet(table)
        if links.isEmpty() and parents:
            break
        seed = F.lit(len(parents))
        ends = links.select(F.col("a").alias("node"), F.col("b").alias("next")).unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("next")))
        first = ends.groupBy("node").agg(F.min_by("next", F.xxhash64("next", seed)).alias("next"))
        parent = F.when(F.xxhash64("next", seed) < F.xxhash64("node", seed), F.col("next")).otherwise(F.col("node"))
        table = scratch_path(spark, "parents")
        first.select("node", parent.alias("parent")).write.parquet(table)
        parents.append(spark.read.parquet(table))
        a, b = (parents[-1].select(F.col("node").alias(c), F.col("parent").alias(f"{c}_parent")) for c in "ab")
        links = links.join(a, "a").join(b, "b").select(F.col("a_parent").alias("a"), F.col("b_parent").alias("b"))
    found = parents.pop().withColumnRenamed("parent", "component")
    while parents:
        later = found.select(F.col("node").alias("parent"), "component")
        found = parents.pop().join(later, "parent", "left").select("node", F.coalesce("component", "parent").alias("component"))
    return found
