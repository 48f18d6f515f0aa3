"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import result_only, stored


def _to_least(pairs: DataFrame) -> DataFrame:
    """pairs (u, v) with the least v of each u as m, where that is less than u itself."""
    return pairs.join(pairs.groupBy("u").agg(F.min("v").alias("m")), "u").withColumn("m", F.least("u", "m"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for edges (u, v): root is the least node that a node reaches, for all nodes but the roots.

    Nodes hang themselves under the least neighbour of their neighbours until all stars are flat,
    which takes about the logarithm of the longest path. Edges to oneself and nulls don't count.
    """
    return result_only(lambda: _flat(edges), "components")


def _flat(edges: DataFrame) -> DataFrame:
    edges = stored(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before = _state(edges)
    while True:
        both = edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smaller = _to_least(larger)
        hung = smaller.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(smaller.select("u", F.col("m").alias("v")))
        edges = stored(hung.distinct(), "edges")
        after = _state(edges)
        if after == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = after
