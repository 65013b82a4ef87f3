"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in component size. Each step is a min aggregation, combined
map-side, and a skew-aware join, so no task holds a whole component.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from wattledger.llm.tables import stored
from wattledger.operators.skew import join_skewed


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to its `component`, identified by its smallest node.

    Component roots (the smallest nodes) and isolated nodes are omitted from the result.
    """
    edges = stored(_canonical_edges(raw_edges), "edges")
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)), "edges")
    return edges.select(col("child").alias("node"), col("parent").alias("component"))


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each distinct `node`, defaulting to the node itself if unmatched."""
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def merge_labels(labels: np.ndarray, indices: np.ndarray) -> None:
    """Within a task, merge the groups at `indices` under their smallest label, in place."""
    selected_labels = labels[indices]
    min_label = selected_labels.min()
    if selected_labels.max() > min_label:
        labels[np.isin(labels, selected_labels[selected_labels > min_label])] = (
            min_label
        )


def _canonical_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("a", "b").alias("child"), least("a", "b").alias("parent")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    grandparents = _min_parents(edges).withColumnRenamed("child", "parent")
    joined = join_skewed(edges, grandparents, "parent", "left")
    return joined.select("child", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined = join_skewed(edges, _min_parents(edges), "child")
    source = when(col("parent") == col("lowest"), col("child")).otherwise(col("parent"))
    return _canonical_edges(joined.select(source.alias("a"), col("lowest").alias("b")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has degree 1, so that its parent is its component's root."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    checks = endpoints.groupBy("node").agg(
        (bool_or("is_child") & (count("*") > 1)).alias("fault")
    )
    return checks.filter("fault").count() == 0
