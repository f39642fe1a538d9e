"""Distributed connected components using randomized contraction.

Each iteration maps every node to the minimum of itself and its neighbours under some ordering,
then relabels the edges with those representatives. Using a new ordering each time shrinks any
graph by a constant factor, so the iteration count is logarithmic (Boegeholz, Brand and Todor, 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from marketvane.runtime import checkpoint_to_shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` that has an edge (`a`, `b`) to another node.

    Each component is identified by the id of one of its nodes.
    """
    mappings = []
    edges = checkpoint_to_shared_dir(_deduplicate_edges(edges))
    while not mappings or not edges.isEmpty():
        # Order by id first: edges often form stars around their smallest node, which this
        # ordering contracts in a single iteration.
        sort_key = xxhash64("other", lit(len(mappings))) if mappings else col("other")
        endpoints = explode(array("a", "b"))
        candidates = edges.withColumn("node", endpoints).withColumn("other", endpoints)
        mapping = checkpoint_to_shared_dir(
            candidates.groupBy("node").agg(min_by("other", sort_key).alias("merged"))
        )
        for endpoint_col in ("a", "b"):
            relabeled = edges.join(
                mapping.toDF(endpoint_col, "merged"), endpoint_col
            ).drop(endpoint_col)
            edges = relabeled.withColumnRenamed("merged", endpoint_col)
        edges = checkpoint_to_shared_dir(_deduplicate_edges(edges))
        mappings.append(mapping)

    labels = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("merged", "component"), "merged", "left"
        ).select("node", coalesce("component", "merged").alias("component"))
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return normalized.filter("a != b").distinct()
