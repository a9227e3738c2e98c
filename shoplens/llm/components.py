"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of the edges (a, b).

    In each turn every component joins its smallest neighbour; chains of such steps are
    shortened by doubling. Edges within a component are dropped, so the work shrinks.
    """
    live = edges.where("a != b").select("a", "b")
    live = materialize(live.union(live.select("b", "a")).distinct())
    labels = live.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    while not live.isEmpty():
        up = live.groupBy("a").agg(F.min("b").alias("to"))
        up = materialize(up.select("a", F.least("a", "to").alias("to")))
        while True:
            over = up.select(F.col("a").alias("to"), F.col("to").alias("next"))
            longer = materialize(up.join(over, "to").select("a", F.col("next").alias("to"), (F.col("to") != F.col("next")).alias("moved")))
            up = longer.select("a", "to")
            if longer.where("moved").isEmpty():
                break
        labels = labels.join(up.withColumnRenamed("a", "component"), "component", "left")
        labels = materialize(labels.select("node", F.coalesce("to", "component").alias("component")))
        live = live.join(up, "a").select(F.col("to").alias("x"), "b").join(up.withColumnsRenamed({"a": "b", "to": "y"}), "b")
        live = materialize(live.where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
    return labels
