"""Compute the connected components of an edge list by iterative graph contraction.

See Boegeholz, Brand and Todor, "In-database connected component analysis" (2020).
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
    when,
    xxhash64,
)

from podium.session import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return a (`node`, `component`) row per node of the edges (`a`, `b`), which must be non-null.

    Each iteration relabels every node with its lowest-ranked neighbour, including itself, and drops
    the resulting self-loops. Randomizing the node order every other iteration eliminates a constant
    fraction of nodes, so even a long chain converges in logarithmically many iterations. A
    high-degree node costs only a map-side minimum and a skewed join that Spark can split.
    """
    edges = stage(edge_list.select("a", "b"))
    label_history = []
    while not label_history or not edges.isEmpty():
        seed = len(label_history) // 2
        a_is_min = col("a") < col("b")
        if seed:
            a_is_min = xxhash64("a", lit(seed)) < xxhash64("b", lit(seed))
        min_node = when(a_is_min, col("a")).otherwise(col("b"))
        endpoints = edges.select(
            explode(array("a", "b")).alias("node"), min_node.alias("first")
        )
        rank = xxhash64("first", lit(seed)) if seed else col("first")
        labels = stage(
            endpoints.groupBy("node").agg(min_by("first", rank).alias("component"))
        )
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "a", labels), "b", labels
        ).filter(col("a") != col("b"))
        canonical = relabelled.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = stage(canonical.distinct())
        label_history.append(labels)

    components = label_history.pop()
    for labels in reversed(label_history):
        components = _relabel_nodes(labels, "component", components)
    return stage(components.select("node", "component"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unmatched nodes unchanged."""
    joined = df.join(
        labels.select("node", "component").toDF(column, "new_name"), column, "left"
    )
    return joined.withColumn(column, coalesce("new_name", column)).drop("new_name")
