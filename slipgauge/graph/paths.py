"""Shortest paths, longest paths and reachability over edges partitioned by ``in_blocks``.

Each algorithm iterates until convergence: traverse the blocks with pending messages, then send
boundary node updates to the other blocks. State is kept for boundary nodes only, and there is no
limit on path length.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, expr, greatest, lit, struct, when

from slipgauge.graph import walks
from slipgauge.graph.blocks import (
    get_edges_per_block,
    find_boundary_nodes,
    filter_active_blocks,
    visit,
)
from slipgauge.operators.skew import broadcast_if_small, salted_join
from slipgauge.operators.tables import union_by_name
from slipgauge.session import checkpoint
from slipgauge.sources.files import working_table

# Approximate number of (origin, boundary node) pairs a Spark task emits per edge in a block.
_PAIRS_PER_EDGE = 10


def propagate_min_labels(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the minimum (``cost``, ``label``) for each node reachable from a seed.

    ``seeds`` has ``block``, ``node``, ``cost`` and ``label`` for each block where a source node has
    an outgoing edge. Traversing an edge adds its ``length``, which must be non-negative, to the
    cost.
    """
    columns = ("node", "cost", "label")
    cost_label = struct("cost", "label")
    results = [visit(edges, seeds, walks.spread_labels, columns)]
    state = find_boundary_nodes(edges).where("leaves").select("node", "block", "leaves")
    while True:
        state = checkpoint(
            union_by_name(
                [state, results[-1].select("node", "block", cost_label.alias("best"))]
            )
            .repartition("node")
            .groupBy("node", "block")
            .agg(F.max("leaves").alias("leaves"), F.min("best").alias("known"))
            .withColumn("best", F.min("known").over(Window.partitionBy("node")))
            .where("leaves")
        )
        messages = state.where("best IS DISTINCT FROM known").select(
            "block", "node", "best.*"
        )
        if not (count := messages.count()):
            min_labels = (
                union_by_name(results)
                .groupBy("node")
                .agg(F.min(cost_label).alias("best"))
            )
            return min_labels.select("node", "best.*")
        results.append(
            visit(
                filter_active_blocks(edges, messages, count),
                messages,
                walks.spread_labels,
                columns,
            )
        )


def longest_distances(edges: DataFrame) -> DataFrame:
    """Compute the longest ``distance`` to each node with incoming edges; others are implicitly 0.

    The distance is the maximum of 0 and each predecessor's distance plus the edge's ``length``. It
    is null for nodes on or downstream of a cycle.
    """
    columns = ("node", "distance")
    node_window = Window.partitionBy("node")
    all_reported = F.count("reported").over(node_window) == col("entering_blocks")
    state = find_boundary_nodes(edges).selectExpr(
        "node",
        "block",
        "entering_blocks",
        "leaves AND entering_blocks > int(enters) AS gate",
        "bigint(NULL) AS distance",
    )
    results = [visit(edges, state.where("gate"), walks.settle_distances, columns)]
    while True:
        state = checkpoint(
            union_by_name(
                [state, results[-1].withColumnRenamed("distance", "reported")]
            )
            .repartition("node")
            .groupBy("node", "block")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("entering_blocks", "gate", "reported")
                ),
                F.max("distance").alias("known"),
            )
            .where("entering_blocks > 0")
            .withColumn(
                "distance", when(all_reported, F.max("reported").over(node_window))
            )
        )
        entry_nodes = state.where("gate")
        messages = entry_nodes.where("distance IS DISTINCT FROM known")
        if not (count := messages.count()):
            break
        active_inputs = (
            filter_active_blocks(df, messages, count) for df in (edges, entry_nodes)
        )
        results.append(visit(*active_inputs, walks.settle_distances, columns))
    is_resolved = F.count("distance") == F.count("*")
    return (
        union_by_name(results)
        .groupBy("node", "block")
        .agg(F.max("distance").alias("distance"))
        .groupBy("node")
        .agg(when(is_resolved, F.max("distance")).alias("distance"))
    )


def count_reachable_nodes(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Count the ``nodes`` reachable from each ``origin`` by ``kind``, excluding the origin itself.

    An edge's ``kind`` is that of its ``dst``. Interior nodes are counted within their block, so
    (origin, node) pairs are written only for boundary nodes.
    """
    boundary_nodes = find_boundary_nodes(edges)
    boundary_flags = boundary_nodes.selectExpr(
        "block", "node AS dst", "true AS on_border"
    )
    edges = checkpoint(edges.join(boundary_flags, ["block", "dst"], "left"))
    routes = boundary_nodes.where("leaves").selectExpr("node", "block AS next_block")
    exit_counts = boundary_nodes.groupBy("block").agg(count_if("enters").alias("exits"))
    sources = edges.selectExpr("block", "src AS origin", "src AS node")
    frontier = sources.distinct().join(origins, "origin", "left_semi")
    visited = []
    results = []
    with ExitStack() as stack:
        while True:
            # A checkpoint would retain Spark's size estimate, which is squared in each iteration.
            messages = stack.enter_context(working_table(edges.sparkSession, frontier))
            if not (count := messages.count()) and results:
                break
            visited.append(messages)
            # Traverse from all of an origin's entry nodes so its latest block counts are complete.
            inbox = union_by_name(visited).join(
                messages, ["block", "origin"], "left_semi"
            )
            results.append(_traverse_blocks(edges, inbox, exit_counts, count))
            frontier = (
                salted_join(
                    results[-1].dropna(subset="node"),
                    routes,
                    "node",
                    spread_by="origin",
                )
                .where("next_block != block")
                .selectExpr("next_block AS block", "origin", "node")
                .distinct()
                .join(union_by_name(visited), ["block", "origin", "node"], "left_anti")
            )
    return (
        union_by_name(results)
        .groupBy("origin", "kind", "node", when(col("node").isNull(), col("block")))
        .agg(F.max("nodes").alias("nodes"))
        .groupBy("origin", "kind")
        .agg(F.sum("nodes").alias("nodes"))
    )


def _traverse_blocks(
    edges: DataFrame, inbox: DataFrame, exit_counts: DataFrame, max_blocks: int
) -> DataFrame:
    """Traverse from each origin's entry nodes, salting blocks with many origins and exit nodes."""
    block_size = get_edges_per_block(edges.sparkSession)
    load = col("count") * greatest(col("exits") / _PAIRS_PER_EDGE, lit(1))
    block_stats = inbox.groupBy("block").count().join(exit_counts, "block", "left")
    salts = checkpoint(
        block_stats.select("block", ceil(load / block_size).alias("lanes"))
    )
    salts = broadcast_if_small(salts, at_most=max_blocks)
    return visit(
        edges.join(salts, "block").withColumn(
            "lane", expr("explode(sequence(0, lanes - 1))")
        ),
        inbox.join(salts, "block").withColumn(
            "lane", expr("pmod(hash(origin), lanes)")
        ),
        walks.explore,
        ("origin", "node", "kind", "nodes"),
        by=("block", "lane"),
    )
