"""Distributed connected components for graphs that may not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, least

from pathcredit.llm.corpus import Save, join_lookup


def find_component_roots(raw_edges: DataFrame, save: Save) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``raw_edges`` is a two-column edge list. Large-star and small-star steps alternate until only
    stars remain, which takes a logarithmic number of iterations even on a long chain.
    """
    edges = save(_canonicalize_edges(raw_edges))
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("root", "node"))
        larger_neighbors = _with_min_neighbor(symmetric_edges).filter("root > node")
        edges = save(
            _canonicalize_edges(
                larger_neighbors.select("root", least("node", "lowest"))
            )
        )
        small_star_edges = _with_min_neighbor(edges).select(
            explode(array("node", "root")), "lowest"
        )
        edges = save(_canonicalize_edges(small_star_edges))
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the larger node to the smaller, and deduplicate."""
    pairs = edges.toDF("a", "b").filter("a != b")
    return pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    return join_lookup(
        edges, edges.groupBy("node").agg(F.min("root").alias("lowest")), "node"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple outgoing edges, or both outgoing and incoming edges."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    role_counts = endpoints.groupBy("node").agg(
        expr("count_if(points) + int(any(NOT points)) AS roles")
    )
    return role_counts.filter("roles > 1").count() == 0
