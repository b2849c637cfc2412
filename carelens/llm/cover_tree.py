"""Inner-product search in a cover tree.

Every vector gets one more component that brings all of them to the same length, so they lie on
a sphere, and the inner product with a query depends only on the angle between the two.  A node
of the tree covers its vectors within an angle of its centre; that bounds all their products from
both sides.  A search opens the most promising node first, skips nodes whose bounds lie outside
the wanted range, and computes exact products in the leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

LEAF_ROWS, MOST_CHILDREN = 32, 64
# A child's radius over its parent's.
SHRINK = 0.7
# Bounds are floating-point numbers; this much more angle makes up for their rounding.
SLACK = 1e-6


@dataclass
class Node:
    rows: np.ndarray
    children: list["Node"] = field(default_factory=list)
    centres: np.ndarray | None = None
    angles: np.ndarray | None = None


class CoverTree:
    """A cover tree over the rows of an integer matrix."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        points = vectors.astype(float)
        squares = np.einsum("ij,ij->i", points, points)
        self.length = float(np.sqrt(squares.max(initial=0)))
        self.points = np.c_[points, np.sqrt(np.maximum(self.length**2 - squares, 0))] / (self.length or 1)
        self.root = Node(np.arange(len(vectors)))
        pending = [(self.root, 2.0)]
        while pending:
            node, radius = pending.pop()
            pending += self._split(node, radius)

    def _split(self, node: Node, radius: float) -> list[tuple[Node, float]]:
        """Cover a node's rows by balls of a smaller radius whose centres lie outside one another's.

        A node whose rows are too far apart for that, or few, stays a leaf.
        """
        if len(node.rows) <= LEAF_ROWS:
            return []
        points = self.points[node.rows]
        distance = np.linalg.norm(points - points[0], axis=1)
        radius = min(radius, float(distance.max())) * SHRINK
        nearest, centres = np.zeros(len(points), dtype=int), [0]
        while distance.max() > radius:
            if len(centres) == MOST_CHILDREN:
                return []
            centre = int(distance.argmax())
            to_centre = np.linalg.norm(points - points[centre], axis=1)
            closer = to_centre < distance
            nearest[closer], distance[closer] = len(centres), to_centre[closer]
            centres.append(centre)
        if len(centres) == 1:
            return []
        node.children = [Node(node.rows[nearest == i]) for i in range(len(centres))]
        node.centres = points[centres]
        reach = np.zeros(len(centres))
        np.maximum.at(reach, nearest, distance)
        node.angles = 2 * np.arcsin(np.minimum(reach / 2, 1)) + SLACK
        return [(child, radius) for child in node.children]

    def best(self, query: np.ndarray, k: int, ids: np.ndarray, takes: Callable[[np.ndarray], np.ndarray],
             least: float = -np.inf, most: float = np.inf, scored: dict[int, np.ndarray] | None = None) -> list[tuple[int, int]]:
        """The ``k`` rows with the highest product from ``least`` to ``most``: (score, id), ties by smaller id.

        ``takes`` says which of some rows may be returned.  ``scored`` keeps the leaves' products for
        further searches with the same query.
        """
        scored = {} if scored is None else scored
        size = float(np.linalg.norm(query.astype(float)))
        scale = size * self.length
        towards = np.append(query, 0) / (size or 1)
        found: list[tuple[int, int]] = []
        opened, number = [(-most, 0, self.root)], 1
        while opened:
            bound, _, node = heapq.heappop(opened)
            if len(found) == k and -bound < found[-1][0]:
                break
            if node.children:
                angle = np.arccos(np.clip(node.centres @ towards, -1, 1))
                high = scale * np.cos(np.maximum(angle - node.angles, 0)) + SLACK * scale
                low = scale * np.cos(np.minimum(angle + node.angles, np.pi)) - SLACK * scale
                for i in np.flatnonzero((high >= least) & (low <= most)):
                    heapq.heappush(opened, (-min(high[i], most), number, node.children[i]))
                    number += 1
                continue
            if id(node) not in scored:
                scored[id(node)] = self.vectors[node.rows] @ query
            score = scored[id(node)]
            inside = (score >= least) & (score <= most) & takes(node.rows)
            found += zip(score[inside].tolist(), ids[node.rows[inside]].tolist())
            found = sorted(found, key=lambda pair: (-pair[0], pair[1]))[:k]
        return found
