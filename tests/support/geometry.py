"""Brute-force reference implementations of geometry operations."""

import math

import numpy as np

METRES_PER_DEGREE = np.array([84_400, 111_000])


def ring_edges(rings):
    return [
        (tuple(a), tuple(b))
        for ring in rings
        for a, b in zip(ring, [*ring[1:], *ring[:1]])
    ]


def covers(rings, x, y):
    """Return whether each point is on the boundary or inside by the even-odd rule. Accepts scalars or arrays."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    on_edge = np.zeros(x.shape, bool)
    inside = np.zeros(x.shape, bool)
    for (x1, y1), (x2, y2) in ring_edges(rings):
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        on_edge |= (
            (cross_product == 0)
            & ((x - x1) * (x - x2) <= 0)
            & ((y - y1) * (y - y2) <= 0)
        )
        inside ^= ((y1 > y) != (y2 > y)) & ((cross_product > 0) == (y2 > y1))
    return on_edge | inside


def metres_between(a, b):
    return math.dist(a * METRES_PER_DEGREE, b * METRES_PER_DEGREE)


def offset(point, east_m=0.0, north_m=0.0):
    return {
        "lon": point["lon"] + east_m / 84_400,
        "lat": point["lat"] + north_m / 111_000,
    }


def brute_force_components(nodes, edges):
    """Map each node to the minimum node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
