"""Exact maximum inner-product search in a ball tree (Ram and Gray, 2012), for batches of queries."""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

# Pads every bound well beyond floating-point error, so that a true match is never pruned.
_TOLERANCE = 1e-9


@dataclass
class TopKMatches:
    """The running top-k matches for each query, sorted by descending score, then ascending ID."""

    scores: np.ndarray
    ids: np.ndarray

    def admits(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray | int
    ) -> np.ndarray:
        """Return a mask of candidates that outrank their query's k-th match. `scores` has one row per query."""
        kth_score = self.scores[query_indices, -1:]
        kth_id = self.ids[query_indices, -1:]
        return (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))

    def add(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidates into the top-k matches. `query_indices` may contain duplicates."""
        updated_queries = np.unique(query_indices)
        k = self.scores.shape[1]
        query_indices = np.concatenate([query_indices, updated_queries.repeat(k)])
        scores = np.concatenate([scores, self.scores[updated_queries].ravel()])
        ids = np.concatenate([ids, self.ids[updated_queries].ravel()])
        order = np.lexsort((ids, -scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_indices],
            ids[top_indices],
        )


class BallTreeNode:
    """A node with a bounding ball. Leaves store their vectors; internal nodes split them between two children."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int):
        self.centre = vectors.mean(axis=0)
        self.least_id = ids.min()
        distances = np.linalg.norm(vectors - self.centre, axis=1)
        self.radius = (
            distances.max() * (1 + _TOLERANCE)
            + np.linalg.norm(self.centre) * _TOLERANCE
        )
        self.children: list[BallTreeNode] = []
        if len(ids) <= leaf_rows:
            self.ids, self.vectors = ids, vectors
            return
        # A median split along the axis through two distant points keeps the tree balanced, even with duplicates.
        pivot = vectors[distances.argmax()].astype(float)
        axis = vectors[np.linalg.norm(vectors - pivot, axis=1).argmax()] - pivot
        halves = np.array_split(np.lexsort((ids, vectors @ axis)), 2)
        self.children = [
            BallTreeNode(ids[half], vectors[half], leaf_rows) for half in halves
        ]


def search(
    root: BallTreeNode, query_ids: np.ndarray, queries: np.ndarray, top_k: TopKMatches
) -> int:
    """Update `top_k` in place with matches from the tree, and return the number of inner products computed.

    Scores within a node are bounded above by `dot(query, centre) + |query| * radius`. Nodes are visited in
    descending order of that bound, and pruned for queries whose k-th match they cannot outrank. A query never
    matches its own ID.
    """
    float_queries = queries.astype(float)
    norms = np.linalg.norm(float_queries, axis=1)
    heap = []
    tiebreaker = count()
    num_products = 0

    def enqueue(node: BallTreeNode, active: np.ndarray) -> None:
        bounds = np.floor(
            float_queries[active] @ node.centre + norms[active] * node.radius
        )
        heapq.heappush(heap, (-bounds.max(), next(tiebreaker), node, active, bounds))

    enqueue(root, np.arange(len(queries)))
    while heap:
        _, _, node, active, bounds = heapq.heappop(heap)
        active = active[top_k.admits(active, bounds[:, None], node.least_id).ravel()]
        if not len(active):
            continue
        for child in node.children:
            enqueue(child, active)
        if not node.children:
            # float64 is exact for integers below 2**53, and much faster than integer matrix multiplication.
            is_exact = (
                norms[active].max() * (np.linalg.norm(node.centre) + node.radius)
                < 2**52
            )
            scores = (
                (float_queries if is_exact else queries)[active] @ node.vectors.T
            ).astype(np.int64)
            row, column = np.nonzero(
                top_k.admits(active, scores, node.ids)
                & (query_ids[active, None] != node.ids)
            )
            top_k.add(active[row], scores[row, column], node.ids[column])
            num_products += scores.size
    return num_products
