"""A KD-tree for exact maximum inner product search over integer vectors."""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

#: Sentinel score and id for an empty result slot. Any row outranks them.
NO_SCORE = np.iinfo(np.int64).min + 1
NO_ID = np.iinfo(np.int64).max

_QUERY_BATCH_SIZE = 1024


@dataclass(frozen=True)
class _Node:
    """A tree node with its row indices, bounding box (upper then lower corner) and minimum id."""

    rows: np.ndarray
    corners: np.ndarray
    least_id: int
    children: tuple["_Node", ...]


class KDTree:
    """Splits rows at the median of their widest dimension until at most ``leaf_size`` remain."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int = 256):
        self._ids = ids
        self._points = points
        self._leaf_size = leaf_size
        self._root = self._build(np.arange(len(ids)))
        #: Number of scores computed across all searches, a measure of pruning effectiveness.
        self.scored = 0

    def _build(self, rows: np.ndarray) -> _Node:
        points = self._points[rows]
        upper = points.max(axis=0)
        lower = points.min(axis=0)
        children = ()
        if len(rows) > self._leaf_size:
            sorted_rows = rows[
                np.lexsort([self._ids[rows], points[:, np.argmax(upper - lower)]])
            ]
            children = tuple(map(self._build, np.array_split(sorted_rows, 2)))
        corners = np.concatenate([upper, lower]).astype(np.float64)
        return _Node(rows, corners, self._ids[rows].min(), children)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        cutoff_scores: np.ndarray,
        cutoff_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, row ids and scores for each query's top ``k`` rows above its cutoff.

        Rows rank by descending score, then ascending id. A row with the query's id is skipped.
        """
        scores, ids = (
            np.repeat(cutoff[:, None], k, axis=1)
            for cutoff in (cutoff_scores, cutoff_ids)
        )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            self._traverse(query_ids[batch], queries[batch], scores[batch], ids[batch])
        is_new = _outranks(scores, ids, cutoff_scores[:, None], cutoff_ids[:, None])
        return np.repeat(query_ids, is_new.sum(axis=1)), ids[is_new], scores[is_new]

    def _traverse(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Update the results in place, visiting the node with the highest upper bound first.

        Queries are batched so that scoring a leaf takes one matrix multiplication. A query is pruned
        from any subtree whose bound cannot beat its current k-th result.
        """
        signed_parts = np.hstack(
            [np.maximum(queries, 0), np.minimum(queries, 0)]
        ).astype(np.float64)
        max_abs_score = (
            np.abs(signed_parts).sum(axis=1).max() * np.abs(self._root.corners).max()
        )
        # Doubles are exact below 2 ** 53. Beyond that, score in int64 and add a tolerance to bounds.
        dtype, tolerance = (
            (np.float64, 0)
            if max_abs_score < 2**53
            else (np.int64, max_abs_score * 1e-9)
        )
        queries = queries.astype(dtype)
        tiebreaker = count()
        heap = []

        def push_node(node: _Node, active: np.ndarray) -> None:
            bounds = signed_parts[active] @ node.corners + tolerance
            heapq.heappush(
                heap, (-bounds.max(), next(tiebreaker), node, active, bounds)
            )

        push_node(self._root, np.arange(len(queries)))
        while heap:
            *_, node, active, bounds = heapq.heappop(heap)
            active = active[
                _outranks(bounds, node.least_id, scores[active, -1], ids[active, -1])
            ]
            if not len(active):
                continue
            for child in node.children:
                push_node(child, active)
            if not node.children:
                leaf_scores = (
                    queries[active] @ self._points[node.rows].astype(dtype).T
                ).astype(np.int64)
                leaf_scores[query_ids[active, None] == self._ids[node.rows]] = (
                    NO_SCORE - 1
                )
                _merge_top_k(scores, ids, active, leaf_scores, self._ids[node.rows])
                self.scored += leaf_scores.size


def _outranks(
    scores: np.ndarray, ids: np.ndarray, other_scores: np.ndarray, other_ids: np.ndarray
) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    active: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    """Merge each active query's row of ``new_scores`` into its top-k results in place."""
    k = scores.shape[1]
    rows, columns = np.nonzero(
        _outranks(new_scores, new_ids, scores[active, -1:], ids[active, -1:])
    )
    improved = np.unique(active[rows])
    query_indices = np.concatenate([improved.repeat(k), active[rows]])
    all_scores = np.concatenate([scores[improved].ravel(), new_scores[rows, columns]])
    all_ids = np.concatenate([ids[improved].ravel(), new_ids[columns]])
    order = np.lexsort([all_ids, -all_scores, query_indices])
    top_indices = order[
        np.searchsorted(query_indices[order], improved)[:, None] + np.arange(k)
    ]
    scores[improved], ids[improved] = all_scores[top_indices], all_ids[top_indices]
