"""Weakly and strongly connected components of an edge list (``src``, ``dst``, ``region``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, xxhash64

from slipgauge.graph import walks
from slipgauge.graph.blocks import (
    find_boundary_nodes,
    contract_graph,
    in_blocks,
    reverse_edges,
    visit,
)
from slipgauge.graph.paths import propagate_min_labels
from slipgauge.operators.skew import salted_join
from slipgauge.operators.tables import union_by_name
from slipgauge.session import checkpoint, map_concurrently


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with the ``root`` of its weakly connected component."""
    top_level, *lower_levels = contract_graph(edges, walks.join_neighbours)
    roots = top_level.toDF("node", "root")
    for level in lower_levels:
        joined = salted_join(
            level, roots.toDF("parent", "root"), "parent", "node", "left"
        )
        roots = joined.select("node", coalesce("root", "parent").alias("root"))
    return roots


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with the ``root`` of their strongly connected component.

    Every node on a cycle is returned. Other nodes are either omitted or form singleton components.

    In each iteration, every block first resolves the nodes that are not on a path between its
    boundary nodes. Each remaining node is then labelled with its minimum-rank ancestor and
    descendant. If these are the same node, it is the root. Edges whose endpoints have different
    labels cannot be on a cycle, and the remaining edges form the regions of the next iteration.
    """
    results = []
    while True:
        with in_blocks(edges) as blocks:
            visited = visit(
                blocks,
                find_boundary_nodes(blocks),
                walks.settle_cycles,
                ("node", "root", "dst"),
            )
        results.append(visited.where("root IS NOT NULL").select("node", "root"))
        pending_edges = visited.where("root IS NULL").selectExpr(
            "block", "node AS src", "dst"
        )
        if pending_edges.isEmpty():
            return union_by_name(results)

        labels = _find_min_rank_neighbours(pending_edges, seed=len(results))
        results.append(
            labels.where("upstream = downstream").selectExpr("node", "upstream AS root")
        )
        unresolved_nodes = labels.where("upstream != downstream")
        regions = unresolved_nodes.select("node", xxhash64("upstream", "downstream"))
        edges = salted_join(pending_edges, regions.toDF("src", "region"), "src", "dst")
        edges = salted_join(
            edges, regions.toDF("dst", "other"), "dst", "src", like=pending_edges
        )
        edges = edges.where("region = other").select("src", "dst", "region")


def _find_min_rank_neighbours(blocks: DataFrame, seed: int) -> DataFrame:
    """Find each node's minimum-rank ``upstream`` and ``downstream`` node, including itself.

    Nodes are ranked by hash so that worst-case node ids cannot keep convergence slow.
    """
    seed_cols = {"cost": xxhash64("node", lit(seed)), "label": col("node")}

    def propagate(edges: DataFrame) -> DataFrame:
        nodes = edges.select("block", explode(array("src", "dst")).alias("node"))
        zero_weight_edges = edges.withColumn("length", lit(0))
        return propagate_min_labels(
            zero_weight_edges, nodes.withColumns(seed_cols)
        ).drop("cost")

    forward, backward = map_concurrently(
        blocks.sparkSession, propagate, [blocks, reverse_edges(blocks)]
    )
    labels = forward.toDF("node", "upstream").join(
        backward.toDF("node", "downstream"), "node"
    )
    return checkpoint(labels)
