"""Brute-force reference implementations of the graph and string operators."""

from collections.abc import Iterable


def components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def within_one_edit(a: str, b: str) -> bool:
    """Return whether the Levenshtein distance between two strings is at most 1."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
