"""Groups of things joined by chains of links, however long the chains are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import work_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each node of ``links`` (``a, b``) is joined to.

    Every round links each node's neighbours with the smallest node around it,
    first the greater neighbours and then the smaller ones, until every group is
    a star around its smallest node.  The number of rounds grows with the
    logarithm of the chains' length, and each round only aggregates and joins by
    node, so no task holds a whole group.  Rounds are written below the session's
    shared folder.  Links from or to null are ignored; a link of a node to itself
    makes it known.
    """
    spark, folder = links.sparkSession, work_folder(links.sparkSession, "components")
    links = links.where("a IS NOT NULL AND b IS NOT NULL")
    links.select("a", "b").distinct().write.parquet(f"{folder}/links")
    stored = spark.read.parquet(f"{folder}/links")
    edges, turn, done = stored.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), 0, False
    while not done:
        around = edges.union(edges.select("b", "a"))
        least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        greater = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = greater.groupBy("a").agg(F.min("b").alias("least"))
        smaller = greater.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller.union(least).distinct().write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        done = edges.join(edges.select(F.col("b").alias("a")), "a", "left_semi").isEmpty() and edges.groupBy("a").count().where("count > 1").isEmpty()
        turn += 1
    nodes = stored.select(F.col("a").alias("node")).union(stored.select("b")).distinct()
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
