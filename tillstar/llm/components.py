"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (two columns, either direction) with the smallest node it can reach.

    Returns (node, component). Nodes may be of any type that Spark orders. Links with a null end and links of a
    node to itself are ignored. Each round hangs a node's larger neighbours, then its smaller ones, under its
    smallest neighbour, until every component is a star; that takes about log(longest path) rounds. There are never more links than at first,
    and each half of a round shuffles them once, all links of a node to one task.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(a.isNotNull() & b.isNotNull() & (a != b))
    while True:
        both = edges.select(F.explode(F.array(F.struct(F.col("lo").alias("u"), F.col("hi").alias("v")), F.struct(F.col("hi").alias("u"), F.col("lo").alias("v")))).alias("e")).select("e.*")
        around = Window.partitionBy("u")
        seen = both.repartition("u").distinct().select("u", "v", F.min("v").over(around).alias("least"), F.max("v").over(around).alias("greatest"))
        # A star's centre is smaller than all its neighbours, and its other nodes have one neighbour.
        is_open = (F.col("least") < F.col("u")) & (F.col("least") < F.col("greatest"))
        large = seen.select(F.when(F.col("v") > F.col("u"), F.col("v")).alias("hi"), F.least("u", "least").alias("lo"), (F.col("v") == F.col("least")).alias("nearest"), is_open.alias("open"))
        large = stored(large.where("hi is not null or open"), "links")
        if large.where("open").isEmpty():
            return large.select(F.explode(F.when(F.col("nearest"), F.array("hi", "lo")).otherwise(F.array("hi"))).alias("node"), F.col("lo").alias("component"))
        small = large.where("hi is not null").select("hi", "lo").repartition("hi").distinct().withColumn("least", F.min("lo").over(Window.partitionBy("hi")))
        edges = stored(small.select(F.when(F.col("lo") == F.col("least"), F.col("hi")).otherwise(F.col("lo")).alias("hi"), F.col("least").alias("lo")), "links")
