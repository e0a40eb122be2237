"""Connected components for grouping transitively linked keys and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.skew import lookup
from tablewright.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another with a representative node of its ``component``.

    ``edges`` has ``source`` and ``target`` columns and is treated as undirected.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Every node is relabeled with
    the lowest-hash node within two hops, and the resulting self-loops are dropped. This shrinks
    even a long chain to about a third, so the number of iterations is logarithmic in the size of
    the largest component, and each iteration processes less data than the previous one.
    """
    mappings: list[DataFrame] = []
    remaining = _simplify_edges(edges)
    while not remaining.isEmpty():
        mapping = materialize(_min_neighborhood_label(remaining, seed=len(mappings)))
        mappings.append(mapping)
        relabeled = _relabel_nodes(remaining, "source", mapping, keys_like=remaining)
        remaining = _simplify_edges(
            _relabel_nodes(relabeled, "target", mapping, keys_like=remaining)
        )
    if not mappings:
        return remaining.toDF("node", "component")
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", labels, keys_like=mapping)
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    normalized = edges.filter("source != target").selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return materialize(normalized.distinct())


def _min_neighborhood_label(edges: DataFrame, seed: int) -> DataFrame:
    def select_min_hash_label(candidates: DataFrame) -> DataFrame:
        min_label = F.expr(
            f"min_by(component, xxhash64({seed}, component)) AS component"
        )
        return candidates.groupBy("node").agg(min_label)

    one_hop_labels = select_min_hash_label(
        edges.selectExpr(
            "explode(array(source, target)) AS node", "source", "target"
        ).selectExpr("node", "explode(array(source, target)) AS component")
    )
    neighbors = edges.selectExpr(
        "explode(map(source, target, target, source)) AS (origin, node)"
    )
    return select_min_hash_label(
        lookup(neighbors, one_hop_labels, "node").selectExpr(
            "origin AS node", "component"
        )
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, keys_like: DataFrame
) -> DataFrame:
    new_labels = mapping.selectExpr(f"node AS {column}", "component AS new_name")
    joined = lookup(df, new_labels, column, "left", keys_like)
    return joined.withColumn(column, F.coalesce("new_name", column)).select(df.columns)
