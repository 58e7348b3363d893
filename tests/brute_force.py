"""Brute-force reference implementations of the library's distributed algorithms."""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable


def great_circle_metres(
    point_a: tuple[float, float], point_b: tuple[float, float]
) -> int:
    """Compute the great-circle distance in metres from the chord length on a unit sphere."""

    def to_cartesian(latitude: float, longitude: float) -> tuple[float, float, float]:
        lat = math.radians(latitude)
        lon = math.radians(longitude)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return round(
        2
        * 6_371_000
        * math.asin(
            min(1, math.dist(to_cartesian(*point_a), to_cartesian(*point_b)) / 2)
        )
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> list[set]:
    """Find connected components using breadth-first search."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    components, unvisited = [], set(nodes)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while frontier:
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - component
            component = component | frontier
        components.append(component)
        unvisited -= component
    return components
