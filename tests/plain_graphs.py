"""Reference implementation of connected components (depth-first search), used to verify the Spark jobs."""

from collections import defaultdict
from collections.abc import Iterable


def reference_connected_components(edges: Iterable[tuple]) -> dict[int, int]:
    """Map each integer node to the smallest integer node in its component. Other node types only provide connectivity."""
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    root_by_node = {}
    for start in sorted(node for node in neighbours if isinstance(node, int)):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in root_by_node:
                root_by_node[node] = start
                stack += neighbours[node]
    return {node: root for node, root in root_by_node.items() if isinstance(node, int)}
