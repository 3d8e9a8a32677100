"""Brute-force reference implementation of connected components."""

from collections import defaultdict
from collections.abc import Iterable


def reference_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest node id in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_by_node = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_by_node:
                component_by_node[node] = root
                stack += neighbours[node]
    return component_by_node
