"""Minimum-cost binary labelling of graph nodes using max-flow/min-cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def find_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut.

    A positive terminal capacity is an edge from the source to the node, and a negative one an edge
    from the node to the sink. An edge (u, v, capacity) adds to the cost if it crosses the cut. Ties
    are broken in favour of the cut with the fewest nodes on the source side.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, excess, residual, on_source_side
            )
            if end is None:
                # No later augmenting path can pass through these nodes, so their side is final.
                for node in predecessors:
                    on_source_side[node] = True
            else:
                _augment(start, end, predecessors, excess, residual)
    return on_source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        if excess[node] < 0:
            return predecessors, node
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not on_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                queue.append(neighbour)
    return predecessors, None


def _augment(
    start: int,
    end: int,
    predecessors: dict[int, int],
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    path, node = [], end
    while node != start:
        path.append((predecessors[node], node))
        node = predecessors[node]
    flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
    excess[start] -= flow
    excess[end] += flow
    for u, v in path:
        residual[u][v] -= flow
        residual[v][u] += flow
