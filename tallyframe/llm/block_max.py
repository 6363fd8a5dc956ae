"""Exact cosine nearest-neighbour search with a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from tallyframe.llm.batches import concat_ranges

BLOCK_SIZE = 64

# Round cosine similarities so that floating-point summation order never breaks a tie.
_DECIMALS = 12


class BlockMaxIndex:
    """Inverted index over unit vectors, partitioned into blocks of ``block_size`` examples.

    Each posting list is split into one segment per block, and the ``_cut_*`` arrays store each
    segment's block, maximum weight and offset. The dot product of the query weights and those
    maxima is an upper bound on the cosine similarity of every example in a block. Blocks are scored
    in descending order of that bound until no remaining block can enter the top k.
    """

    def __init__(
        self,
        examples: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = BLOCK_SIZE,
    ) -> None:
        order = np.lexsort((examples, terms))
        self._examples = examples[order]
        self._weights = weights[order]
        n_blocks = examples.max(initial=0) // block_size + 1
        posting_keys = (
            terms[order].astype(int) * n_blocks + self._examples // block_size
        )
        segment_keys, starts = np.unique(posting_keys, return_index=True)
        self._cut_block = segment_keys % n_blocks
        self._cut_maximum = np.maximum.reduceat(self._weights, starts)
        self._cut_offsets = np.append(starts, len(order))
        self._term_offsets = np.searchsorted(
            segment_keys // n_blocks, np.arange(n_terms + 1)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``k`` examples that share a query term, and their cosine similarities.

        Results are sorted by descending similarity, with ties broken by lowest example index.
        """
        starts = self._term_offsets[terms]
        ends = self._term_offsets[terms + 1]
        segments = concat_ranges(starts, ends)
        query_weights = np.repeat(weights, ends - starts)
        blocks = self._cut_block[segments]
        upper_bounds = (
            np.bincount(blocks, query_weights * self._cut_maximum[segments])
            + 10.0**-_DECIMALS
        )
        pending = np.unique(blocks)
        pending = pending[np.argsort(-upper_bounds[pending])]

        neighbours = np.zeros(0, int)
        cosines = np.zeros(0)
        batch_size = k
        while len(pending):
            in_batch = np.isin(blocks, pending[:batch_size], kind="table")
            examples, scores = self._score(segments[in_batch], query_weights[in_batch])
            neighbours = np.append(neighbours, examples)
            cosines = np.append(cosines, scores)
            top_k = np.lexsort((neighbours, -cosines))[:k]
            neighbours = neighbours[top_k]
            cosines = cosines[top_k]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            if len(neighbours) == k:
                pending = pending[upper_bounds[pending] >= cosines[-1]]
        return neighbours, cosines

    def _score(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self._cut_offsets[segments]
        ends = self._cut_offsets[segments + 1]
        postings = concat_ranges(starts, ends)
        examples, inverse = np.unique(self._examples[postings], return_inverse=True)
        products = self._weights[postings] * np.repeat(query_weights, ends - starts)
        return examples, np.bincount(inverse, products).round(_DECIMALS)
