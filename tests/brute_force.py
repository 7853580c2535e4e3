"""Brute-force reference implementations of the library's distributed algorithms."""

import math
from collections import defaultdict


def min_node_by_component(nodes, edges):
    """Map each node to the minimum node in its connected component."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    labels = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = start
                stack.extend(neighbours[node])
    return labels


def haversine_metres(point_a, point_b):
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return round(
        2
        * 6_371_000
        * math.asin(math.sqrt(min(1, math.sin((lat_a - lat_b) / 2) ** 2 + lon_term)))
    )
