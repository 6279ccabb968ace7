"""Connected components for graphs of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.scaling.skew import Lookup, join_lookup
from wakeline.scaling.workspace import materialize


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a forest with the same connected components, for use within a task.

    The result has one edge from each non-root node to its root, so fewer edges than nodes.
    """
    nodes, endpoints = np.unique(np.concatenate((left, right)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(node, other)`` with its ``component``, a member's id.

    Uses randomized contraction: each round rehashes the nodes and merges each one into the node
    with the lowest hash among itself and its neighbours (Bögeholz et al., "In-database connected
    component analysis", 2020). The graph shrinks by a constant factor per round, even for long
    chains, and each round is checkpointed.
    """
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    both_directions = F.inline(F.array(F.struct("node", "other"), reversed_edge))
    edges = materialize(input_edges.select(both_directions).distinct())
    round_mappings: list[DataFrame] = []
    while not edges.isEmpty():
        min_endpoint = F.least(
            _priority("node", len(round_mappings)),
            _priority("other", len(round_mappings)),
        )
        representative = F.min_by(min_endpoint["node"], min_endpoint["hash"]).alias(
            "component"
        )
        component_lookup = Lookup.of(
            edges.groupBy("node").agg(representative), ["node"]
        )
        round_mappings.append(component_lookup.table)
        for _ in range(2):
            edges = (
                component_lookup.join(edges, "inner")
                .select("other", "component")
                .toDF("node", "other")
            )
        edges = materialize(edges.where(F.col("node") != F.col("other")).distinct())

    labels = round_mappings.pop() if round_mappings else edges.toDF("node", "component")
    for mapping in reversed(round_mappings):
        joined = join_lookup(mapping.toDF("member", "node"), labels, ["node"])
        labels = joined.select("member", F.coalesce("component", "node")).toDF(
            "node", "component"
        )
    return labels


def _priority(node_col: str, round_number: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(round_number), node_col).alias("hash"),
        F.col(node_col).alias("node"),
    )
