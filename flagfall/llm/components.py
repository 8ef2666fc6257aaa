"""Connected components via iterative graph contraction, using only Spark aggregations and joins."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.cluster import materialize
from flagfall.llm.joins import join_skewed


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in `edges` (a, b) to `root`, the representative node of its connected component.

    Each iteration relabels a node with the lowest-hashing node among itself and its neighbours, then drops the
    resulting self-loops. The hash seed changes per iteration, so even a path graph shrinks by a constant factor and
    needs only a logarithmic number of iterations. Edges of high-degree nodes are aggregated before the shuffle, and
    each iteration is materialized to shared storage. Nodes with only self-loops are omitted.
    """
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
    label_history = []
    for seed in count():
        edges = edges.filter(F.col("a") != F.col("b"))
        edges = materialize(
            edges.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
        if edges.isEmpty():
            break
        min_endpoint = F.least(
            *(
                F.struct(
                    F.xxhash64(endpoint, F.lit(seed)), F.col(endpoint).alias("name")
                )
                for endpoint in "ab"
            )
        )
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first")
        )
        labels = materialize(
            candidates.groupBy("node").agg(F.min("first")["name"].alias("root"))
        )
        label_history.append(labels)
        edges = _relabel_nodes(_relabel_nodes(edges, "a", labels), "b", labels)
    if label_history:
        roots = label_history.pop()
    for labels in reversed(label_history):
        roots = materialize(_relabel_nodes(labels, "root", roots))
    return roots


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = join_skewed(
        df,
        labels.select(F.col("node").alias(column), F.col("root").alias("new")),
        column,
    )
    return joined.withColumn(column, F.coalesce("new", column)).select(df.columns)
