"""Partition a graph's edges into blocks of bounded size.

Traversing one edge per Spark job would take as many jobs as the longest path has edges. Instead,
edges are grouped into blocks by project. Each iteration fully traverses each block, and only
cross-block messages are shuffled to the next iteration. A project too large for one block is
ordered by graph locality before it is split, so that a path crosses block boundaries only a few
times per block, regardless of how task ids are assigned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from slipgauge.graph import walks
from slipgauge.operators.ordered import add_surrogate_keys
from slipgauge.operators.skew import broadcast_if_small, find_heavy_keys, salted_join
from slipgauge.operators.tables import union_by_name
from slipgauge.session import checkpoint
from slipgauge.sources.files import working_table

# Pickle the traversal functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(walks)

# Session config for the target edges per block. Keeping a project in one block may double the size.
EDGES_PER_BLOCK_KEY = "spark.slipgauge.blockLinks"
_DEFAULT_EDGES_PER_BLOCK = "100000"


def get_edges_per_block(spark: SparkSession) -> int:
    return int(spark.conf.get(EDGES_PER_BLOCK_KEY, _DEFAULT_EDGES_PER_BLOCK))


@contextmanager
def in_blocks(links: DataFrame, along_links: bool = True) -> Iterator[DataFrame]:
    """Assign a ``block`` to each edge (``src``, ``dst``, ``region``), keeping regions together.

    Oversized regions are split by graph locality if ``along_links`` is set, or more cheaply by id.
    The result is stored only while the context is open, so checkpoint any derived DataFrames
    before exiting.
    """
    links, block_size = checkpoint(links), get_edges_per_block(links.sparkSession)
    # The unit of assignment is a whole region, or a single edge if the region is oversized.
    if oversized_regions := find_heavy_keys(links, "region", block_size):
        small, large = oversized_regions.split(links)
        sort_cols = ["dst", "src"]
        if along_links:
            large = checkpoint(
                salted_join(large, _layout(large).toDF("dst", "path"), "dst", "src")
            )
            sort_cols.insert(0, "path")
        keyed_edges = union_by_name(
            [small, large.withColumn("piece", struct(*sort_cols))]
        )
        # Each split of a region adds iterations, so avoid also splitting at partition boundaries.
        indexed_edges = add_surrogate_keys(keyed_edges, ["region", "piece"], "place")
    else:
        index_cols = {"piece": lit(0), "place": monotonically_increasing_id()}
        indexed_edges = links.orderBy("region").withColumns(index_cols)
    first_index = F.min("place").over(Window.partitionBy("region", "piece"))
    blocks = indexed_edges.withColumn("first_place", first_index).selectExpr(
        *links.columns, f"first_place div {block_size} AS block"
    )
    with working_table(links.sparkSession, blocks.drop("region")) as stored_blocks:
        yield stored_blocks


def contract_graph(links: DataFrame, walk: Callable, *columns: str) -> list[DataFrame]:
    """Contract each connected component to one node and return the levels, coarsest first.

    A level maps each ``node`` to the ``parent`` it was merged into, plus any extra ``columns`` from
    ``walk``. Each iteration contracts the components within each block. Nodes shared by several
    blocks produce edges between parents, which form the smaller graph for the next iteration.
    Choosing parents by hash shrinks a chain by a constant factor even with worst-case node ids.
    """
    schema = ", ".join(f"{name} BIGINT" for name in ("block", "node", "root", *columns))
    levels = []
    while not levels or not links.isEmpty():
        candidate = struct(xxhash64("root", lit(len(levels))), "root", "block")
        with in_blocks(links, along_links=False) as blocks:
            members = checkpoint(
                blocks.groupBy("block")
                .applyInArrow(walk, schema)
                .withColumn("chosen", F.min(candidate).over(Window.partitionBy("node")))
            )
        selected = members.where("block = chosen.block")
        levels.insert(
            0, selected.select("node", col("chosen.root").alias("parent"), *columns)
        )
        min_parent = F.min("parent").over(Window.partitionBy("block", "root"))
        roots = members.select(
            "block", "root", col("chosen").dropFields("block").alias("parent")
        )
        parent_edges = (
            roots.distinct().withColumn("anchor", min_parent).where("parent != anchor")
        )
        edge_exprs = ("anchor.root AS src", "parent.root AS dst", "0 AS region")
        links = parent_edges.selectExpr(*edge_exprs).distinct()
    return levels


def _layout(links: DataFrame) -> DataFrame:
    """Return each ``node`` with a ``path`` sort key that places it near its neighbours.

    The path is the node's component id followed by its rank within its parent at each level.
    """
    top_level, *lower_levels = contract_graph(links, walks.rank_neighbours, "rank")
    paths = top_level.select("node", array("parent", "rank").alias("path"))
    for level in lower_levels:
        joined = salted_join(
            level, paths.toDF("parent", "path"), "parent", "node", "left"
        )
        path = array_append(coalesce("path", array("parent")), col("rank"))
        paths = joined.select("node", path.alias("path"))
    return paths


def reverse_edges(links: DataFrame) -> DataFrame:
    return links.withColumns({"src": col("dst"), "dst": col("src")})


def find_boundary_nodes(links: DataFrame) -> DataFrame:
    """Return the nodes that appear in multiple blocks, with one row per node and block.

    ``leaves`` and ``enters`` indicate whether the node has outgoing and incoming edges in the
    block. ``entering_blocks`` counts the blocks in which it has incoming edges.
    """
    endpoints = expr(
        "inline(array(struct(src AS node, true), struct(dst AS node, false)))"
    )
    node_window = Window.partitionBy("node")
    return checkpoint(
        links.select("block", endpoints.alias("node", "outgoing"))
        .groupBy("node", "block")
        .agg(F.max("outgoing").alias("leaves"), (~F.min("outgoing")).alias("enters"))
        .withColumn("blocks", count("*").over(node_window))
        .withColumn("entering_blocks", count_if("enters").over(node_window))
        .where("blocks > 1")
    )


def visit(
    links: DataFrame,
    inbox: DataFrame,
    walk: Callable,
    columns: tuple[str, ...],
    by: tuple[str, ...] = ("block",),
) -> DataFrame:
    """Cogroup ``links`` with ``inbox``, apply ``walk`` to each group and checkpoint the result."""
    schema = ", ".join(f"{name} BIGINT" for name in ("block", *columns))
    # Re-alias the columns to avoid ambiguous references when inbox is derived from links.
    inbox = inbox.toDF(*inbox.columns)
    return checkpoint(
        links.groupBy(*by).cogroup(inbox.groupBy(*by)).applyInArrow(walk, schema)
    )


def filter_active_blocks(
    df: DataFrame, messages: DataFrame, message_count: int
) -> DataFrame:
    """Filter to blocks with pending messages. ``message_count`` bounds the broadcast size."""
    active_blocks = broadcast_if_small(
        messages.select("block").distinct(), at_most=message_count
    )
    return df.join(active_blocks, "block", "left_semi")
