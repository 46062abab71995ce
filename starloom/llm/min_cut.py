"""Binary labelling of the nodes of a small graph using a minimum s-t cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut.

    Ties are broken in favour of the smallest source side. A positive terminal capacity is an edge
    from the source to the node, and a negative one is an edge from the node to the sink. An edge
    ``(a, b, capacity)`` gives the cost of putting two nodes on different sides. Flow is pushed
    along shortest augmenting paths until the sink is unreachable from the source.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        total = residual[u].get(v, 0) + capacity
        residual[u][v] = residual[v][u] = total

    source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            parents, end = _find_augmenting_path(start, excess, residual, source_side)
            if end is None:
                # No later augmentation can make the sink reachable from these nodes.
                for node in parents:
                    source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Search breadth-first for the nearest node with residual capacity to the sink, if any."""
    parents = {start: start}
    queue = [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not source_side[neighbour]:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None
