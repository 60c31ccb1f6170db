"""Connected components of a graph of links, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlens.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for columns ``a`` and ``b``.

    In each round every node joins its smallest neighbour, if that is smaller, and links
    are redrawn between the joined nodes. At least every second linked node goes in a
    round, so the rounds grow with the logarithm of a component's size.
    """
    edges = materialize(links.select("a", "b").where("a <> b").distinct())
    roots = materialize(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node")))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joins = materialize(both.groupBy("a").agg(F.min("b").alias("to")).where("to < a"))
        moved = lambda rows, column: rows.join(joins.withColumnRenamed("a", column), column, "left").withColumn(
            column, F.coalesce("to", column)).drop("to")
        edges = materialize(moved(moved(edges, "a"), "b").where("a <> b").distinct())
        roots = materialize(moved(roots, "root"))
    return roots.select("node", "root")
