"""Brute-force reference implementations for validating the distributed graph algorithms."""

from collections import Counter
from collections.abc import Iterable, Mapping


def reference_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_modularity(weights: Mapping[tuple, int], labels: Mapping) -> float:
    total_weight = sum(weights.values())
    strengths = Counter()
    for (a, b), weight in weights.items():
        strengths[labels[a]] += weight
        strengths[labels[b]] += weight
    internal_weight = sum(
        weight for (a, b), weight in weights.items() if labels[a] == labels[b]
    )
    return internal_weight / total_weight - sum(
        (strength / (2 * total_weight)) ** 2 for strength in strengths.values()
    )
