"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from queuetide.operators.skew import lookup_join
from queuetide.session import materialize


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its ``component``. The smallest node itself gets no row.

    The iteration count is logarithmic in component size, regardless of diameter. No step collects a node's
    adjacency list, and each step is materialized, so losing an executor requires recomputing at most one step.
    """
    edges = _materialize_edges(node_pairs)
    while not _is_star_forest(edges):
        edges = _materialize_edges(_large_star(edges))
        edges = _materialize_edges(_small_star(edges))
    return edges.toDF("node", "component")


def _materialize_edges(node_pairs: DataFrame) -> DataFrame:
    edges = node_pairs.select(
        greatest(*node_pairs.columns).alias("high"),
        least(*node_pairs.columns).alias("low"),
    )
    return materialize(edges.filter(col("high") > col("low")).distinct(), "edges")


def _find_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest neighbour, if it has a smaller one."""
    joined = lookup_join(
        edges, _find_parents(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return joined.select("high", coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return lookup_join(edges, _find_parents(edges), ["high"], "inner").select(
        explode(array("high", "low")), "parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    is_internal = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_internal.alias("inner"))
        .filter("inner")
        .count()
        == 0
    )
