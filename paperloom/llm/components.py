"""Connected components using alternating small-star and large-star steps, with a local union-find in each task.

Based on Kiveris et al. 2014, "Connected components in MapReduce and beyond", and Park et al. 2016,
"Partition aware connected component computation in distributed systems". Nodes are hash-partitioned.
Each node links to the smallest node of its component in its own partition, and only that local minimum
links to the component's global minimum, so no task receives all of a giant component.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.llm.joins import salted_join
from paperloom.llm.scratch import Workspace
from paperloom.settings import get_parallelism
from paperloom.sources.storage import materialize

_EDGE_SCHEMA = "node long, link long"
# Graph partitions are hashed to tasks, so the load is balanced only with several partitions per task.
_PARTITIONS_PER_CORE = 4


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component. Nodes are numbered from 0."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return root


def connected_components(
    input_edges: DataFrame, workspace: Workspace, part_edges: int = 500_000
) -> DataFrame:
    """Return ``(node, component)`` for a materialised table of ``(node, link)`` edges, ignoring self-loops.

    The component ID is the smallest reachable node. Iterates until all partitions converge.
    """
    n_partitions = max(
        _PARTITIONS_PER_CORE * get_parallelism(input_edges.sparkSession),
        math.ceil(input_edges.count() / part_edges),
    )
    partition_cols = {
        f"{end}_part": F.pmod(F.xxhash64(end), F.lit(n_partitions)).cast("int")
        for end in ("node", "link")
    }
    endpoint_partition = F.explode(F.array_distinct(F.array(*partition_cols)))
    edges = input_edges.filter("node != link").selectExpr(
        "greatest(node, link) AS node", "least(node, link) AS link"
    )
    while True:
        forests = (
            edges.withColumns(partition_cols)
            .groupBy("node_part")
            .applyInArrow(_small_star, _EDGE_SCHEMA)
        )
        grouped = (
            forests.withColumns(partition_cols)
            .withColumn("part", endpoint_partition)
            .groupBy("part")
        )
        stars = workspace.keep(
            grouped.applyInArrow(
                _large_star, f"{_EDGE_SCHEMA}, component long, settled boolean"
            )
        )
        if stars.filter("NOT settled").count() == 0:
            return stars.filter("component IS NOT NULL").select("node", "component")
        edges = stars.filter("node != link").select("node", "link")


def label_components(
    members: DataFrame, edges: DataFrame, workspace: Workspace, *tie_break_cols: str
) -> DataFrame:
    """Add ``component_id``, the smallest id in the component, to rows with ``id`` and ``node`` columns.

    ``kept`` flags the rows with that id and, among those, the smallest ``tie_break_cols`` values. Null ids
    sort last.
    """
    joined = salted_join(
        members, connected_components(edges, workspace), ["node"], "left"
    )
    joined = materialize(
        joined.withColumn("component", F.coalesce("component", "node"))
    )
    sort_key = F.struct(F.isnull("id").alias("unnamed"), "id", *tie_break_cols)
    min_keys = materialize(
        joined.groupBy("component").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n_rows")
        )
    )
    labelled = salted_join(
        joined, min_keys.drop("n_rows"), ["component"], counts=min_keys
    )
    return labelled.select(
        *members.columns,
        F.col("first.id").alias("component_id"),
        (sort_key == F.col("first")).alias("kept"),
    )


class _LocalGraph:
    """One task's subgraph. Edges point from the larger node to the smaller, and nodes are indexed in sorted order."""

    def __init__(self, edges: pa.Table):
        endpoints = np.concatenate([edges["node"], edges["link"]])
        self.nodes, first_indices, node_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        self.part = np.concatenate([edges["node_part"], edges["link_part"]])[
            first_indices
        ]
        self.greater, self.lesser = np.split(node_indices, 2)
        self.root = find_local_roots(len(self.nodes), self.greater, self.lesser)

    def relink(self, selected: np.ndarray) -> np.ndarray:
        """Return new links: selected nodes point to their (partition, root) group's minimum, and it to the root."""
        group_keys = (
            self.part[selected].astype(np.int64) * len(self.nodes) + self.root[selected]
        )
        _, first_indices, group_indices = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        local_min = selected[first_indices[group_indices]]
        return self.nodes[
            np.where(local_min == selected, self.root[selected], local_min)
        ]


def _small_star(edges: pa.Table) -> pa.Table:
    """Connect the smaller neighbours of a partition's nodes to each other."""
    graph = _LocalGraph(edges)
    non_roots = np.flatnonzero(graph.root != np.arange(len(graph.nodes)))
    return pa.table({"node": graph.nodes[non_roots], "link": graph.relink(non_roots)})


def _large_star(edges: pa.Table) -> pa.Table:
    """Relink a partition's nodes and their larger neighbours towards the smallest locally reachable node.

    A partition has converged (``settled``) if the smaller endpoint of each cross-partition edge is a root.
    Once all partitions have converged, both endpoints of every edge have the same root.
    """
    graph = _LocalGraph(edges)
    in_partition = graph.part == edges["part"][0].as_py()
    boundary_nodes = graph.lesser[
        in_partition[graph.greater] != in_partition[graph.lesser]
    ]
    selected = np.union1d(np.flatnonzero(in_partition), graph.greater)
    return pa.table(
        {
            "node": graph.nodes[selected],
            "link": graph.relink(selected),
            "component": pa.array(
                graph.nodes[graph.root[selected]], mask=~in_partition[selected]
            ),
            "settled": np.full(
                len(selected),
                np.array_equal(graph.root[boundary_nodes], boundary_nodes),
            ),
        }
    )
