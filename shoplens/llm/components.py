"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    near = both.join(least, "a")
    if large:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    moved = near.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def components(edges: DataFrame, path: str) -> DataFrame:
    """Columns id and component, the smallest id reachable, for every node that has an edge.

    ``edges`` has the columns a and b.  Alternating star operations turn every
    component into a star around its smallest node in a few rounds.  Each round
    is written under ``path``, so that a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    state, done, turn = None, False, 0
    while not done:
        edges.write.parquet(f"{path}/{turn}")
        edges = spark.read.parquet(f"{path}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        done, state, turn = now == state or not now[0], now, turn + 1
        if not done:
            edges = _stars(_stars(edges, True), False)
    roots = edges.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
