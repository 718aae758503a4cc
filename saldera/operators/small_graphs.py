"""In-memory strongly connected components for subgraphs known to fit in a single task."""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa


def strong_components(edges: pa.Table) -> pa.Table:
    """Label each node on a cycle with a representative of its strongly connected component (Kosaraju's algorithm)."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for source, target in zip(
        edges["src"].to_pylist(), edges["dst"].to_pylist(), strict=True
    ):
        successors[source].append(target)
        predecessors[target].append(source)

    visited = set()
    postorder = [
        node
        for start in list(successors)
        for node in _depth_first(start, successors, visited)
    ]
    nodes, components, visited = [], [], set()
    for start in reversed(postorder):
        members = list(_depth_first(start, predecessors, visited))
        if len(members) > 1:
            nodes += members
            components += [start] * len(members)

    node_type = edges["src"].type
    return pa.table(
        {
            "graph": pa.repeat(edges["graph"][0], len(nodes)),
            "node": pa.array(nodes, node_type),
            "component": pa.array(components, node_type),
        }
    )


def _depth_first(start, adjacency: dict, visited: set) -> Iterator:
    """Yield the unvisited nodes reachable from ``start`` in postorder. Iterative to avoid the recursion limit."""
    if start in visited:
        return
    visited.add(start)
    stack = [(start, iter(adjacency[start]))]
    while stack:
        node, neighbours = stack[-1]
        for neighbour in neighbours:
            if neighbour not in visited:
                visited.add(neighbour)
                stack.append((neighbour, iter(adjacency[neighbour])))
                break
        else:
            stack.pop()
            yield node
