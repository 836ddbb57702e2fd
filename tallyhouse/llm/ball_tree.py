"""Maximum inner-product search within one shard, using branch and bound on a ball tree.

Scores within a node are bounded by q·centre + |q|·radius. See Ram and Gray, "Maximum Inner-Product
Search Using Cone Trees" (2012). A batch of queries shares one best-first traversal, and a node is
pruned for any query whose kth score exceeds the node's upper bound.
"""

import heapq
from itertools import count

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
# Relative margin added to floating-point bounds so that rounding error never prunes a candidate.
_EPSILON = 1e-9


class BallTreeNode:
    """Ball tree over integer `points` and `ids`, split recursively between two distant pivots."""

    def __init__(
        self, points: np.ndarray, ids: np.ndarray, leaf_size: int = 256
    ) -> None:
        self.centre = points.mean(axis=0)
        distances = np.linalg.norm(points - self.centre, axis=1)
        self.radius = distances.max() + _EPSILON * (
            distances.max() + np.linalg.norm(self.centre)
        )
        self.halves: list[BallTreeNode] = []
        if len(points) <= leaf_size:
            self.points, self.ids = points, ids
            return
        pivot_a = points[distances.argmax()].astype(np.float64)
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        for indices in np.array_split(
            np.lexsort((ids, points @ (pivot_a - pivot_b))), 2
        ):
            self.halves.append(BallTreeNode(points[indices], ids[indices], leaf_size))


class TopKSearch:
    """Find the top `k` points for each query, ordered by score descending, then id ascending.

    Each query's results are initialised with the kth score and id found in other shards, and a
    point is added only if it ranks higher. `n_scored` counts the inner products computed.
    """

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        k: int,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        self._queries, self._own_ids = queries, query_ids
        self._floats = queries.astype(np.float64)
        self._norms = np.linalg.norm(self._floats, axis=1)
        self.scores, self.ids = (
            np.repeat(kth[:, None], k, axis=1) for kth in (scores, ids)
        )
        self.n_scored = 0

    def walk(self, root: BallTreeNode) -> None:
        tiebreaker = count()
        all_indices = np.arange(len(self._queries))
        heap = [
            (
                0.0,
                next(tiebreaker),
                root,
                all_indices,
                np.full(len(all_indices), np.inf),
            )
        ]
        while heap:
            _, _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= self.scores[active, -1]]
            if len(active) and not node.halves:
                self._score(node, active)
            for child in node.halves if len(active) else ():
                bounds = (
                    self._floats[active] @ child.centre
                    + self._norms[active] * child.radius
                )
                heapq.heappush(
                    heap, (-bounds.max(), next(tiebreaker), child, active, bounds)
                )

    def _score(self, leaf: BallTreeNode, active: np.ndarray) -> None:
        if (
            self._norms[active].max() * (np.linalg.norm(leaf.centre) + leaf.radius)
            < 2**52
        ):
            scores = (self._floats[active] @ leaf.points.T.astype(np.float64)).astype(
                np.int64
            )
        else:
            scores = self._queries[active] @ leaf.points.T
        self.n_scored += scores.size
        row, column = np.nonzero(scores >= self.scores[active, -1:])
        query_indices = active[row]
        scores = scores[row, column]
        ids = leaf.ids[column]
        is_better = (scores > self.scores[query_indices, -1]) | (
            ids < self.ids[query_indices, -1]
        )
        is_better &= ids != self._own_ids[query_indices]
        changed = np.unique(query_indices[is_better])
        k = self.scores.shape[1]
        query_indices = np.concatenate(
            (np.repeat(changed, k), query_indices[is_better])
        )
        scores = np.concatenate((self.scores[changed].ravel(), scores[is_better]))
        ids = np.concatenate((self.ids[changed].ravel(), ids[is_better]))
        order = np.lexsort((ids, ~scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], changed)[:, None] + np.arange(k)
        ]
        self.scores[changed], self.ids[changed] = scores[top_k], ids[top_k]
