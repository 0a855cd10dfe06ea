"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.session import new_run_folder


def _towards_least(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step: every node ``u`` hands its least neighbour (or itself) to its larger, or its other, neighbours."""
    if larger:
        edges = edges.union(edges.select("v", "u"))
        least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        moved = edges.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        least = edges.groupBy("u").agg(F.min("v").alias("least"))
        moved = edges.join(least, "u").select("v", "least").union(least).toDF("u", "v")
    return moved.filter("u != v").distinct()


def least_members(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (u, v): the least node it is connected to.

    Alternating star steps shorten all paths to the least node at once, so
    the number of passes grows with the logarithm of the longest path.  Each
    pass is written to the shared run folder, which also cuts the lineage.
    Self-links and repeated edges are allowed; no edges give no rows.
    """
    spark, folder = edges.sparkSession, new_run_folder(edges.sparkSession, "components")
    every = edges.select(F.col("u").alias("node")).union(edges.select("v")).distinct()
    links, before, step = edges.filter("u != v").distinct(), None, 0
    while True:
        _towards_least(_towards_least(links, larger=True), larger=False).write.parquet(f"{folder}/{step}")
        links = spark.read.parquet(f"{folder}/{step}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before, step = state, step + 1
    return every.join(links, every.node == links.u, "left").select("node", F.coalesce("v", "node").alias("root"))
