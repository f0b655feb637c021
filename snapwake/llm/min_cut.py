"""Minimum-cost binary labelling of a graph's nodes, solved as a minimum s-t cut.

See Greig, Porteous and Seheult, "Exact Maximum A Posteriori Estimation for Binary Images" (1989).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import pairwise


def find_min_cut_source_side(
    node_weights: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the smallest set of nodes that forms the source side of a minimum cut.

    A positive node weight is the cost of excluding the node (its capacity from the source), and a
    negative one gives the cost of including it (its capacity to the sink). An edge `(u, v, cost)`
    incurs its cost if exactly one endpoint is included. Flow is pushed along shortest augmenting
    paths until none remain, and the nodes still reachable from the source are returned.
    """
    excess = list(node_weights)
    residual = [defaultdict(int) for _ in excess]
    for u, v, cost in edges:
        residual[u][v] += cost
        residual[v][u] += cost
    while True:
        parents = _search_residual_graph(excess, residual)
        sinks = [node for node in parents if excess[node] < 0]
        if not sinks:
            return set(parents)
        for sink in sinks:
            _augment(sink, parents, excess, residual)


def _search_residual_graph(
    excess: list[int], residual: list[dict[int, int]]
) -> dict[int, int]:
    """Return the BFS parent map from all nodes with positive excess. Roots map to themselves."""
    queue = [node for node, capacity in enumerate(excess) if capacity > 0]
    parents = {node: node for node in queue}
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents:
                parents[neighbour] = node
                if excess[neighbour] >= 0:
                    queue.append(neighbour)
    return parents


def _augment(
    sink: int,
    parents: dict[int, int],
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    path = [sink]
    while parents[path[-1]] != path[-1]:
        path.append(parents[path[-1]])
    flow = min(
        excess[path[-1]], -excess[sink], *(residual[u][v] for v, u in pairwise(path))
    )
    excess[path[-1]] -= flow
    excess[sink] += flow
    for v, u in pairwise(path):
        residual[u][v] -= flow
        residual[v][u] += flow
