"""Graph traversals within one block of edges. They run on executors, one block at a time."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def _rows(table: pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in columns))


def _build_block_table(
    links: pa.Table, columns: tuple[str, ...], rows: list[tuple]
) -> pa.Table:
    """Build a table of int64 columns, with the block id of ``links`` as the first column."""
    values = {"block": [links["block"][0].as_py()] * len(rows)}
    values |= {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    return pa.table(
        {name: pa.array(column, pa.int64()) for name, column in values.items()}
    )


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to the union-find forest ``roots`` and return each node's smallest connected node.

    All roots attach to their smallest neighbour at once, then pointer jumping flattens the trees.
    """
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def join_neighbours(links: pa.Table) -> pa.Table:
    """Label each node with the smallest node in its weakly connected component."""
    endpoints = np.concatenate([links["src"].to_numpy(), links["dst"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = union_roots(np.arange(len(nodes)), *node_indices.reshape(2, -1))
    block = pa.repeat(links["block"][0], len(nodes))
    return pa.table({"block": block, "node": nodes, "root": nodes[roots]})


def rank_neighbours(links: pa.Table) -> pa.Table:
    """Run ``join_neighbours`` and rank the nodes in breadth-first order from their root."""
    components = join_neighbours(links)
    successors, predecessors = _build_adjacency_lists(links)
    visited = components["root"].unique().to_pylist()
    ranks = dict.fromkeys(visited, 0)
    for node in visited:
        for neighbour in successors[node] + predecessors[node]:
            if neighbour not in ranks:
                ranks[neighbour] = len(visited)
                visited.append(neighbour)
    rank_values = [ranks[node] for node in components["node"].to_pylist()]
    return components.append_column("rank", pa.array(rank_values, pa.int64()))


def settle_cycles(links: pa.Table, border: pa.Table) -> pa.Table:
    """Return a ``root`` per node of a block-local cycle, and edges cross-block cycles may use."""
    successors, predecessors = _build_adjacency_lists(links)
    border_nodes = set(border["node"].to_pylist())
    unresolved = _find_reachable_nodes(
        border_nodes, successors
    ) & _find_reachable_nodes(border_nodes, predecessors)
    roots = _find_scc_roots(successors, predecessors)
    sizes = Counter(roots.values())
    rows = [
        (n, root, None)
        for n, root in roots.items()
        if sizes[root] > 1 and n not in unresolved
    ]
    rows += [
        (src, None, dst)
        for src in unresolved
        for dst in successors[src]
        if dst in unresolved
    ]
    return _build_block_table(links, ("node", "root", "dst"), rows)


def _build_adjacency_lists(links: pa.Table) -> tuple[dict[int, list], dict[int, list]]:
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in _rows(links, "src", "dst"):
        successors[src].append(dst)
        predecessors[dst].append(src)
    return successors, predecessors


def _find_reachable_nodes(sources: set[int], neighbours: dict[int, list]) -> set[int]:
    reached, frontier = set(), sources
    while frontier:
        reached |= frontier
        frontier = {
            neighbour for node in frontier for neighbour in neighbours[node]
        } - reached
    return reached


def _find_scc_roots(
    successors: dict[int, list], predecessors: dict[int, list]
) -> dict[int, int]:
    """Map each node to the root of its strongly connected component (Kosaraju's algorithm)."""
    visited, postorder = set(), []
    stack = [(node, False) for node in successors]
    while stack:
        node, is_finished = stack.pop()
        if is_finished:
            postorder.append(node)
        elif node not in visited:
            visited.add(node)
            stack += [(node, True), *((dst, False) for dst in successors[node])]
    roots = {}
    stack = [(node, node) for node in postorder]
    while stack:
        node, root = stack.pop()
        if node not in roots:
            roots[node] = root
            stack += [(src, root) for src in predecessors[node]]
    return roots


def spread_labels(links: pa.Table, inbox: pa.Table) -> pa.Table:
    """Propagate the minimum (cost, label) from ``inbox``, adding edge lengths to the cost."""
    successors = defaultdict(list)
    for src, dst, length in _rows(links, "src", "dst", "length"):
        successors[src].append((dst, length))
    queue = sorted(set(_rows(inbox, "cost", "label", "node")))
    best = {}
    while queue:
        cost, label, node = heapq.heappop(queue)
        if node not in best:
            best[node] = (node, cost, label)
            for dst, length in successors[node]:
                heapq.heappush(queue, (cost + length, label, dst))
    return _build_block_table(links, ("node", "cost", "label"), list(best.values()))


def settle_distances(links: pa.Table, gates: pa.Table) -> pa.Table:
    """Return each node's longest distance over this block's edges; null if one is unresolved.

    ``gates`` are the nodes that also have incoming edges in other blocks. Their outgoing edges can
    be traversed only once their distance is supplied.
    """
    successors = defaultdict(list)
    in_degree = Counter()
    for src, dst, length in _rows(links, "src", "dst", "length"):
        successors[src].append((dst, length))
        in_degree[dst] += 1
    entry_distances = dict(_rows(gates, "node", "distance"))
    ready = [
        (node, 0)
        for node in successors
        if node not in in_degree and node not in entry_distances
    ]
    ready += [
        (node, distance)
        for node, distance in entry_distances.items()
        if distance is not None
    ]
    max_distance = Counter()
    while ready:
        node, distance = ready.pop()
        for dst, length in successors[node]:
            max_distance[dst] = max(max_distance[dst], distance + length)
            in_degree[dst] -= 1
            if not in_degree[dst] and dst not in entry_distances:
                ready.append((dst, max_distance[dst]))
    rows = [
        (node, None if degree else max_distance[node])
        for node, degree in in_degree.items()
    ]
    return _build_block_table(links, ("node", "distance"), rows)


def explore(links: pa.Table, inbox: pa.Table) -> pa.Table:
    """List the border nodes reachable from each origin's entry nodes; count the rest by kind."""
    successors = defaultdict(set)
    kinds = {}
    border_nodes = set()
    for src, dst, kind, on_border in _rows(links, "src", "dst", "kind", "on_border"):
        successors[src].add(dst)
        kinds[dst] = kind
        if on_border:
            border_nodes.add(dst)
    entries = defaultdict(set)
    origins_by_entries = defaultdict(list)
    for origin, node in _rows(inbox, "origin", "node"):
        entries[origin].add(node)
    for origin, nodes in entries.items():
        origins_by_entries[frozenset(nodes)].append(origin)
    rows = []
    for frontier, origins in origins_by_entries.items():
        reached = set()
        while (
            frontier := set().union(*(successors[node] for node in frontier)) - reached
        ):
            reached |= frontier
        interior, exits = reached - border_nodes, reached & border_nodes
        counts = Counter(map(kinds.get, interior))
        for origin in origins:
            origin_kind = kinds[origin] if origin in interior else None
            rows += [
                (origin, None, kind, n - (kind == origin_kind))
                for kind, n in counts.items()
            ]
            rows += [(origin, node, kinds[node], 1) for node in exits if node != origin]
    return _build_block_table(links, ("origin", "node", "kind", "nodes"), rows)
