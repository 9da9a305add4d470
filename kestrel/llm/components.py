"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import shared_folder


def _pulled(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with ``least``, the smallest of u and all its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    return edges.join(least, "u").withColumn("least", F.least("least", "u"))


def _both(first: tuple, second: tuple) -> list:
    ends = F.explode(F.array(*[F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in (first, second)]))
    return [ends.alias("edge")]


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b): the smallest node it reaches.

    Alternates two steps that pull every node towards the smallest node near it until nothing
    changes. Each step groups and joins by node; a node with very many edges sends one partial
    minimum per task. Loops and repeated edges are allowed; without edges the result is empty.
    """
    shared_folder(edges.sparkSession)
    now = (edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
           .distinct().checkpoint())
    seen = None
    while True:
        large = (_pulled(now.select(*_both(("u", "v"), ("v", "u"))).select("edge.*")).where("v > u")
                 .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct().checkpoint())
        now = (_pulled(large).select(*_both(("v", "least"), ("u", "least"))).select("edge.*")
               .where("u <> v").distinct().checkpoint())
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
