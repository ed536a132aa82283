"""Exact top-k dot-product search over a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from airlag.llm.arrays import is_run_start, concat_ranges

SparseVector = tuple[np.ndarray, np.ndarray]


class BlockMaxIndex:
    """Inverted index over sparse vectors, each a pair of ascending term ids and their positive weights.

    Every `block_size` consecutive vectors form a block, and the index stores each term's maximum
    weight per block. This gives an upper bound on a block's scores without reading its postings.
    """

    def __init__(
        self, vectors: list[SparseVector], vocab_size: int, block_size: int = 64
    ):
        terms = np.concatenate([np.zeros(0, int), *(terms for terms, _ in vectors)])
        order = np.argsort(terms, kind="stable")
        self._block_size = block_size
        self._vector = np.repeat(
            np.arange(len(vectors), dtype=np.int32),
            [len(terms) for terms, _ in vectors],
        )[order]
        self._weight = np.concatenate(
            [np.zeros(0), *(weights for _, weights in vectors)]
        )[order]

        # A run contains the postings for one term in one block.
        self._run_start = np.flatnonzero(
            is_run_start(terms[order]) | is_run_start(self._vector // block_size)
        )
        self._run_length = np.diff(self._run_start, append=len(order))
        self._run_block = self._vector[self._run_start] // block_size
        self._run_max = np.maximum.reduceat(self._weight, self._run_start)
        self._first_run = np.searchsorted(
            terms[order][self._run_start], np.arange(vocab_size + 1)
        )

    def _scores(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings = concat_ranges(self._run_start[runs], self._run_length[runs])
        vector_ids, inverse = np.unique(self._vector[postings], return_inverse=True)
        return vector_ids, np.bincount(
            inverse,
            self._weight[postings] * np.repeat(query_weights, self._run_length[runs]),
        )

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top `k` vectors that share a term with the query.

        Ties are broken by lowest index. Blocks are scanned in descending order of their upper bounds
        until no remaining block can change the result.
        """
        terms, weights = query
        top_ids, scores = np.zeros(0, int), np.zeros(0)
        if not len(terms):
            return top_ids, scores
        run_counts = self._first_run[terms + 1] - self._first_run[terms]
        runs = concat_ranges(self._first_run[terms], run_counts)
        query_weights = np.repeat(weights, run_counts)
        upper_bounds = np.bincount(
            self._run_block[runs], query_weights * self._run_max[runs]
        )
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        batch_size = 4
        while len(pending_blocks):
            in_batch = np.isin(self._run_block[runs], pending_blocks[:batch_size])
            candidate_ids, candidate_scores = self._scores(
                runs[in_batch], query_weights[in_batch]
            )
            top_ids = np.append(top_ids, candidate_ids)
            scores = np.append(scores, candidate_scores)
            order = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[order]
            scores = scores[order]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 2 * batch_size
            if len(top_ids) == k:
                could_win_tie = (upper_bounds[pending_blocks] == scores[-1]) & (
                    pending_blocks * self._block_size < top_ids[-1]
                )
                pending_blocks = pending_blocks[
                    (upper_bounds[pending_blocks] > scores[-1]) | could_win_tie
                ]
        return top_ids, scores
