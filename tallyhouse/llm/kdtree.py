"""KD-tree for maximum inner product search over one shard of integer vectors."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

# Scores are clamped to +/- the largest double that fits in a long. NO_SCORE is below that range and marks an empty slot.
SCORE_LIMIT = 2**63 - 1024
NO_SCORE = -SCORE_LIMIT - 1
# Bounds are computed in doubles, so they are padded by this fraction of the maximum possible score.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Node:
    """A tree node with a tight bounding box and either two children (`halves`) or, for a leaf, its vectors."""

    low: np.ndarray
    high: np.ndarray
    halves: tuple[Node, ...] = ()
    ids: np.ndarray | None = None
    vectors: np.ndarray | None = None


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> Node:
    """Build a tree by median splits on the widest dimension. Ties may go to either side, so duplicates cannot unbalance it."""
    low = vectors.min(axis=0).astype(float)
    high = vectors.max(axis=0).astype(float)
    if len(ids) <= leaf_size:
        return Node(low, high, ids=ids, vectors=vectors)
    mid = len(ids) // 2
    child_indices = np.split(
        np.argpartition(vectors[:, np.argmax(high - low)], mid), [mid]
    )
    return Node(
        low,
        high,
        tuple(
            build_tree(ids[indices], vectors[indices], leaf_size)
            for indices in child_indices
        ),
    )


class TopKSearch:
    """Batched branch-and-bound search that tracks the top-k `scores` and `ids` for each query.

    `floors` holds a lower bound on each query's k-th best score. It tightens as leaves are scored,
    and a subtree is pruned for a query when its upper bound is below that lower bound.
    """

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray | None,
        lower_bounds: np.ndarray,
        k: int,
    ):
        self.queries = queries
        self.own_ids = query_ids
        self.floors = lower_bounds.copy()
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.pairs_scored = 0

    def run(self, root: Node) -> TopKSearch:
        """Traverse the tree best-first, prioritizing nodes by their highest upper bound across queries."""
        positive_part = self.queries.clip(min=0).astype(float)
        negative_part = self.queries.clip(max=0).astype(float)
        max_abs_scores = (positive_part - negative_part) @ np.maximum(
            root.high, -root.low
        )
        fits_in_double = max_abs_scores.max() < 2**52
        tiebreaker = count()
        frontier = [
            (
                -np.inf,
                next(tiebreaker),
                root,
                np.arange(len(max_abs_scores)),
                np.full(len(max_abs_scores), np.inf),
            )
        ]
        while frontier:
            _, _, node, query_indices, upper_bounds = heapq.heappop(frontier)
            query_indices = query_indices[
                upper_bounds.clip(min=NO_SCORE) >= self.floors[query_indices]
            ]
            if not len(query_indices):
                continue
            for child in node.halves:
                upper_bounds = (
                    positive_part @ child.high
                    + negative_part @ child.low
                    + _ROUNDING_TOLERANCE * max_abs_scores
                )[query_indices]
                heapq.heappush(
                    frontier,
                    (
                        -upper_bounds.max(),
                        next(tiebreaker),
                        child,
                        query_indices,
                        upper_bounds,
                    ),
                )
            if not node.halves:
                self._admit(
                    query_indices,
                    node.ids,
                    _inner_products(
                        self.queries[query_indices], node.vectors, fits_in_double
                    ),
                )
        return self

    def _admit(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge the leaf scores that meet each query's lower bound into its top-k results."""
        self.pairs_scored += scores.size
        is_candidate = scores >= self.floors[query_indices, None]
        if self.own_ids is not None:
            is_candidate &= self.own_ids[query_indices, None] != ids
        hit_rows, hit_columns = np.nonzero(is_candidate)
        affected_queries = query_indices[is_candidate.any(axis=1)]
        k = self.scores.shape[1]
        candidate_queries = np.concatenate(
            [np.repeat(affected_queries, k), query_indices[hit_rows]]
        )
        scores = np.concatenate(
            [self.scores[affected_queries].ravel(), scores[hit_rows, hit_columns]]
        )
        ids = np.concatenate([self.ids[affected_queries].ravel(), ids[hit_columns]])
        sort_order = np.lexsort((ids, -scores, candidate_queries))
        top_k_indices = sort_order[
            np.searchsorted(candidate_queries[sort_order], affected_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[affected_queries], self.ids[affected_queries] = (
            scores[top_k_indices],
            ids[top_k_indices],
        )
        self.floors[affected_queries] = np.maximum(
            self.floors[affected_queries], self.scores[affected_queries, -1]
        )


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, fits_in_double: bool
) -> np.ndarray:
    """Compute exact inner products. Doubles are much faster, and lossless while every partial sum is below 2 ** 53."""
    estimates = queries.astype(float) @ vectors.astype(float).T
    if fits_in_double:
        return estimates.astype(np.int64)
    clamped = estimates.clip(-SCORE_LIMIT, SCORE_LIMIT).astype(np.int64)
    return np.where(np.abs(clamped) < SCORE_LIMIT, queries @ vectors.T, clamped)
