"""Pure-Python reference implementation of connected components."""

from collections.abc import Iterable


def expected_components(edges: Iterable[tuple]) -> dict:
    """Map each node in `edges` to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
