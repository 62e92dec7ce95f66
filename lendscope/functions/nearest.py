"""Nearest points in a few dimensions, with a k-d tree of boxes.

Only numpy arrays that one task holds come here; :mod:`lendscope.operators.similar` deals tables
over tasks with the same tree.
"""

from __future__ import annotations

import numpy as np

#: Points of a box that are compared one by one.
BOX_POINTS = 64


class Tree:
    """Boxes from median cuts along the widest dimension, ``depth`` levels deep.

    Nodes are numbered as in a heap.  Points that can't be told apart stay in one box.
    """

    def __init__(self, points: np.ndarray, depth: int) -> None:
        dims, nodes = points.shape[1], 2 ** (depth + 1) - 1
        self.depth = depth
        self.dim, self.cut = np.zeros(nodes, np.int64), np.full(nodes, np.inf)
        self.low, self.high = np.full((nodes, dims), -np.inf), np.full((nodes, dims), np.inf)
        held = {0: points}
        for node in range(2**depth - 1):
            mine = held.pop(node)
            if len(mine):
                dim = int(np.argmax(np.ptp(mine, axis=0)))
                values = mine[:, dim]
                cut = np.partition(values, len(values) // 2)[len(values) // 2]
                if cut == values.min():
                    above = values[values > cut]
                    cut = above.min() if len(above) else np.inf
                self.dim[node], self.cut[node] = dim, cut
            right = mine[:, self.dim[node]] >= self.cut[node]
            held[2 * node + 1], held[2 * node + 2] = mine[~right], mine[right]
            for child in (2 * node + 1, 2 * node + 2):
                self.low[child], self.high[child] = self.low[node], self.high[node]
            self.high[2 * node + 1, self.dim[node]] = self.low[2 * node + 2, self.dim[node]] = self.cut[node]

    def box_of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.dim[node]] >= self.cut[node])
        return node

    def boxes_within(self, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of points and the boxes that are nearer to them than their radius."""
        of, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            of, node = np.repeat(of, 2), np.column_stack([2 * node + 1, 2 * node + 2]).ravel()
            gap = np.maximum(0, np.maximum(self.low[node] - points[of], points[of] - self.high[node]))
            near = np.sqrt((gap**2).sum(axis=1)) < radius[of]
            of, node = of[near], node[near]
        return of, node


def distances(asked: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Of each asked point to each other one; summed a dimension at a time, as rows of few numbers sum slowly."""
    total = np.zeros((len(asked), len(points)))
    for mine, others in zip(asked.T, points.T):
        gap = np.subtract.outer(mine, others)
        total += np.multiply(gap, gap, out=gap)
    return np.sqrt(total, out=total)


def _scan(points: np.ndarray, begins: dict[int, tuple[int, int]], asked: np.ndarray, of: np.ndarray, box: np.ndarray, k: int, bound: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per pair of question and box, up to ``k`` nearest points within the question's bound."""
    order = np.argsort(box, kind="stable")
    of, box = of[order], box[order]
    found = []
    for number, first, last in zip(*(lambda b: (box[b], b, np.append(b[1:], len(box))))(np.flatnonzero(np.diff(box, prepend=-1)))):
        start, end = begins.get(int(number), (0, 0))
        for a in range(first, last, 4096):
            mine = of[a : min(last, a + 4096)]
            for b in range(start, end, 4096):
                some = points[b : min(end, b + 4096)]
                distance = distances(asked[mine], some)
                best = np.argpartition(distance, k - 1, axis=1)[:, :k] if len(some) > k else np.broadcast_to(np.arange(len(some)), (len(mine), len(some)))
                near = np.take_along_axis(distance, best, 1)
                row, column = np.nonzero(near <= bound[mine][:, None])
                found.append((mine[row], b + best[row, column], near[row, column]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


def _first(of: np.ndarray, point: np.ndarray, distance: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    order = np.lexsort((point, distance, of))
    of, point, distance = of[order], point[order], distance[order]
    begins = np.flatnonzero(np.diff(of, prepend=-1))
    rank = np.arange(len(of)) - np.repeat(begins, np.diff(np.append(begins, len(of))))
    return of[rank < k], point[rank < k], distance[rank < k]


def nearest(points: np.ndarray, asked: np.ndarray, k: int, bound: np.ndarray | None = None, slack: float = 1.0) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest points to each asked one: places of both, and distances, nearest first.

    Nothing farther than ``bound`` counts.  No distance is more than ``slack`` times the true one.
    """
    bound = np.full(len(asked), np.inf) if bound is None else bound
    if not len(points) or not len(asked):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    tree = Tree(points, max(0, int(np.ceil(np.log2(len(points) / BOX_POINTS)))))
    box = tree.box_of(points)
    order = np.argsort(box, kind="stable")
    edges = np.flatnonzero(np.diff(box[order], prepend=-1))
    begins = {int(box[order[a]]): (a, b) for a, b in zip(edges, np.append(edges[1:], len(order)))}
    sorted_points, home = points[order], tree.box_of(asked)
    of, point, distance = _scan(sorted_points, begins, asked, np.arange(len(asked)), home, k, bound)
    of, point, distance = _first(of, point, distance, k)
    full = np.bincount(of, minlength=len(asked)) == k
    reached = np.zeros(len(asked))
    np.maximum.at(reached, of, distance)
    bound = np.where(full, np.minimum(bound, reached), bound)
    others, boxes = tree.boxes_within(asked, np.where(np.isinf(bound), np.inf, np.nextafter(bound / slack, np.inf)))
    away = boxes != home[others]
    more = _scan(sorted_points, begins, asked, others[away], boxes[away], k, bound)
    of, point, distance = _first(*(np.concatenate(x) for x in zip((of, point, distance), more)), k)
    return of, order[point], distance
