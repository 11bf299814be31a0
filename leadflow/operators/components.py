"""Compute the connected components of a graph from its edge list.

Iterations alternate the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), so the iteration count grows only polylogarithmically with path length.
Before each iteration, every task runs union-find on its local edges, which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from leadflow.operators.skew import salted_lookup, with_group_aggregates
from leadflow.session import materialize


def connected_components(
    edge_list: DataFrame, nodes_in_memory: int = 500_000
) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another, labeling components by their smallest node.

    ``edge_list`` must have two non-null columns of the same type. Direction and duplicate edges are ignored.
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) child", "least(a, b) parent")
    )
    while True:
        contracted = edges.hint("rebalance", "parent").mapInArrow(
            partial(_contract_local_edges, nodes_in_memory), edges.schema
        )
        edges = materialize(contracted.distinct())
        if _is_star_forest(edges):
            roots = edges.selectExpr("parent AS child", "parent").distinct()
            return edges.unionByName(roots).toDF("node", "component")
        edges = _small_star(materialize(_large_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    degrees = endpoints.groupBy("node").agg(
        bool_or("is_child").alias("is_child"), count("*").alias("edges")
    )
    return degrees.filter("is_child AND edges > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's smallest parent, if it has one."""
    grandparents = (
        edges.groupBy("child").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    with_grandparent = salted_lookup(edges, grandparents, ["parent"], spread_by="child")
    return with_grandparent.selectExpr(
        "child", "coalesce(grandparent, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    with_min_parent = with_group_aggregates(
        edges, ["child"], F.min("parent").alias("smallest"), spread_by="parent"
    )
    return with_min_parent.selectExpr(
        "IF(parent = smallest, child, parent) AS child", "smallest AS parent"
    )


def _contract_local_edges(
    nodes_in_memory: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars using union-find, flushing every ``nodes_in_memory`` nodes."""
    parents: dict = {}

    def find_root(node):
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    def flush_stars(schema: pa.Schema) -> pa.RecordBatch:
        children = list(parents)
        edges = {"child": children, "parent": [find_root(child) for child in children]}
        parents.clear()
        return pa.RecordBatch.from_pydict(edges, schema)

    for batch in batches:
        for child, parent in zip(
            batch["child"].to_pylist(), batch["parent"].to_pylist()
        ):
            min_root, max_root = sorted((find_root(child), find_root(parent)))
            if min_root != max_root:
                parents[max_root] = min_root
            if len(parents) >= nodes_in_memory:
                yield flush_stars(batch.schema)
    if parents:
        yield flush_stars(batch.schema)
