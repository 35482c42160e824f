"""Find the shortest path through a layered edit lattice using bidirectional Dijkstra search.

A node is a ``(position, state)`` pair, where positions lie between layers. States and labels are opaque to the search,
so it works both on the rows of a conversation and on the chunk summaries of a long conversation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from heapq import heappop, heappush
from math import inf
from typing import NamedTuple

Node = tuple[int, int]


class Edge(NamedTuple):
    """A state transition that consumes its layer, unless ``advance`` is 0, in which case its cost must be positive."""

    label: str | int
    source: int
    target: int
    cost: int
    advance: int = 1


class _Frontier:
    """Search state for one direction: the priority queue and the final cost of each settled node."""

    def __init__(
        self, origin: Node, steps: Callable[[Node], Iterator[tuple[Edge, Node]]]
    ) -> None:
        self.steps = steps
        self.heap = [(0, origin)]
        self.settled = {}

    @property
    def reach(self) -> float:
        return self.heap[0][0] if self.heap else inf

    def settle_next(self, opposite: _Frontier) -> Iterator[tuple[int, Node, Node]]:
        """Settle the nearest node and yield the total path cost and endpoints of each edge that joins ``opposite``."""
        cost, node = heappop(self.heap)
        if node in self.settled:
            return
        self.settled[node] = cost
        for edge, neighbour in self.steps(node):
            if neighbour not in self.settled:
                heappush(self.heap, (cost + edge.cost, neighbour))
            if neighbour in opposite.settled:
                yield cost + edge.cost + opposite.settled[neighbour], node, neighbour


def find_shortest_path(
    layers: Sequence[Sequence[Edge]], first_state: int, last_state: int
) -> list[Edge] | None:
    """Return the minimum-cost path through one or more ``layers``, or None if there is no path.

    Ties are broken by the lexicographically smallest label sequence. A node's outgoing edges must have distinct labels.
    """

    def get_successors(node: Node) -> Iterator[tuple[Edge, Node]]:
        position, state = node
        edges = layers[position] if position < len(layers) else ()
        return (
            (edge, (position + edge.advance, edge.target))
            for edge in edges
            if edge.source == state
        )

    def get_predecessors(node: Node) -> Iterator[tuple[Edge, Node]]:
        for position in range(max(node[0] - 1, 0), min(node[0] + 1, len(layers))):
            incoming_edges = (
                edge
                for edge in layers[position]
                if (position + edge.advance, edge.target) == node
            )
            yield from ((edge, (position, edge.source)) for edge in incoming_edges)

    start = (0, first_state)
    goal = (len(layers), last_state)
    forward = _Frontier(start, get_successors)
    reverse = _Frontier(goal, get_predecessors)
    min_cost, meeting_nodes = _run_bidirectional_search(forward, reverse)
    if not meeting_nodes:
        return None

    # Backtrack from the meeting nodes so the forward half of every shortest path also has a known cost to the goal.
    cost_to_goal = {node: min_cost - forward.settled[node] for node in meeting_nodes}
    while meeting_nodes:
        node = meeting_nodes.pop()
        for edge, predecessor in get_predecessors(node):
            if (
                predecessor not in cost_to_goal
                and forward.settled.get(predecessor)
                == forward.settled[node] - edge.cost
            ):
                cost_to_goal[predecessor] = cost_to_goal[node] + edge.cost
                meeting_nodes.add(predecessor)
    cost_to_goal |= reverse.settled

    # Greedily pick the smallest label at each step to avoid enumerating all shortest paths.
    path, node = [], start
    while node != goal:
        edge, node = min(
            step
            for step in get_successors(node)
            if cost_to_goal.get(step[1]) == cost_to_goal[node] - step[0].cost
        )
        path.append(edge)
    return path


def _run_bidirectional_search(
    forward: _Frontier, reverse: _Frontier
) -> tuple[float, set[Node]]:
    """Return the minimum cost and the forward endpoint of every edge that joins the frontiers at that cost.

    Both directions keep searching on ties, so all equal-cost paths are covered.
    """
    min_cost, meeting_nodes = inf, set()
    while not reverse.settled or forward.reach + reverse.reach < min_cost + 1:
        expand_forward = not forward.settled or (
            bool(reverse.settled) and forward.reach <= reverse.reach
        )
        frontier, opposite = (
            (forward, reverse) if expand_forward else (reverse, forward)
        )
        for cost, node, neighbour in frontier.settle_next(opposite):
            if cost < min_cost:
                min_cost, meeting_nodes = cost, set()
            if cost == min_cost:
                meeting_nodes.add(node if expand_forward else neighbour)
    return min_cost, meeting_nodes
