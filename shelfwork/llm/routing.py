"""Allocate a word quota to each source and decide which groups of documents fill it.

Operates on totals per source and per membership pattern, never on individual documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Sequence

SourcePattern = tuple[int, ...]


def allocate_budget(
    budget: float, weights: Sequence[float], limits: Sequence[float]
) -> list[float]:
    """Split the budget by weight, redistributing any excess over a limit to the other sources."""
    allocations = [0.0] * len(weights)
    remaining_weight = sum(weights)
    active_sources = [source for source, weight in enumerate(weights) if weight > 0]
    for source in sorted(
        active_sources, key=lambda source: limits[source] / weights[source]
    ):
        allocations[source] = float(
            min(limits[source], budget * weights[source] / remaining_weight)
        )
        budget -= allocations[source]
        remaining_weight -= weights[source]
    return allocations


def solve_min_cost_flow(
    sizes: dict[SourcePattern, int], quotas: Sequence[int], passes: int
) -> dict[SourcePattern, Counter]:
    """Return the number of words each pattern supplies to each of its sources, as a min-cost flow.

    A pattern has one arc for each of the `passes` over its documents, with capacity equal to its
    size, and each pass costs more per word than the previous one. Arcs from a pattern to its sources
    are free, and each source's demand is its quota. A path's cost is therefore that of its first
    arc, so successive shortest paths exhaust one pass for all patterns before starting the next,
    and the flow is optimal for any such convex costs. If the quotas cannot all be met, the result
    is a maximum flow.
    """
    flows: dict[SourcePattern, Counter] = {
        pattern: Counter() for pattern in sorted(sizes)
    }
    demand = list(quotas)
    # residual[a][b] holds the patterns whose flow to source a could be rerouted to source b.
    residual: list[dict[int, dict[SourcePattern, None]]] = [
        defaultdict(dict) for _ in quotas
    ]
    # Sources from which no unmet demand is reachable. Later augmentations cannot change that.
    exhausted: set[int] = set()

    def add_flow(pattern: SourcePattern, source: int, amount: int) -> None:
        flows[pattern][source] += amount
        for other in pattern:
            if flows[pattern][source]:
                residual[source][other][pattern] = None
            else:
                del residual[source][other][pattern]

    def find_augmenting_path(start: SourcePattern) -> list[tuple[SourcePattern, int]]:
        """Find arcs from `start` to unmet demand. Each lets the next arc's pattern reroute flow."""
        paths = {
            source: [(start, source)] for source in start if source not in exhausted
        }
        if direct_path := next(
            (path for source, path in paths.items() if demand[source]), None
        ):
            return direct_path
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            for other, patterns in residual[source].items():
                if patterns and other not in paths and other not in exhausted:
                    paths[other] = [*paths[source], (next(reversed(patterns)), other)]
                    if demand[other]:
                        return paths[other]
                    queue.append(other)
        exhausted.update(paths)
        return []

    for _ in range(passes):
        if not any(demand):
            break
        for start in flows:
            supply = sizes[start]
            while supply and (path := find_augmenting_path(start)):
                reverse_arcs = [
                    (pattern, source)
                    for (_, source), (pattern, _) in zip(path, path[1:])
                ]
                _, target = path[-1]
                amount = min(
                    supply,
                    demand[target],
                    *(flows[p][source] for p, source in reverse_arcs),
                )
                for pattern, source in path:
                    add_flow(pattern, source, amount)
                for pattern, source in reverse_arcs:
                    add_flow(pattern, source, -amount)
                supply -= amount
                demand[target] -= amount
    return {pattern: +flow for pattern, flow in flows.items()}
