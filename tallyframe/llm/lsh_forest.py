"""MinHash signatures and LSH forest search over one tile of texts (Bawa et al., 2005).

Each tree is a trie of short signatures, stored as a sorted array. Two texts with Jaccard similarity
``s`` share a prefix of length ``p`` in one tree with probability ``s ** p``.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tallyframe.llm.batches import sizes_to_offsets, concat_ranges, segment_sums
from tallyframe.llm.words import TokenizedTexts, split_on_whitespace

# The odd multiplier for Fibonacci hashing: 2 ** 64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Shingles are hashed in batches small enough for the permuted hashes to fit in the CPU cache.
_SHINGLES_PER_BATCH = 1024


class SimilarPairs(NamedTuple):
    """Pairs of row indices with their exact similarity; each pair is listed once."""

    first: np.ndarray
    second: np.ndarray
    similarity: np.ndarray


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest configured with a similarity threshold and a target recall.

    A shingle is ``shingle_words`` consecutive lower-cased words, split on ASCII whitespace; a
    shorter text forms a single shingle. A pair at exactly ``threshold`` counts as similar and is
    found with probability at least ``recall``. Recall is higher for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32
    depth: int = 10

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.miss(self.threshold, 1) > 1 - self.recall
        ):
            raise ValueError(
                "The threshold must be in (0, 1], with enough trees for the recall"
            )

    def miss(
        self, similarity: float | np.ndarray, prefix_len: int
    ) -> float | np.ndarray:
        """Return the probability that two texts share no prefix of this length in any tree."""
        return (1 - similarity**prefix_len) ** self.trees

    @cached_property
    def meeting_prefix(self) -> int:
        """The longest prefix length that meets the recall. Texts sharing one must be compared."""
        lengths = range(self.depth, 0, -1)
        return next(
            length
            for length in lengths
            if self.miss(self.threshold, length) <= 1 - self.recall
        )

    def sketch(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's word digest (null if it has no words) and its bucket in each tree."""
        words = _words(texts)
        hashes = _hash_words(words)
        digests = [
            (
                hashlib.blake2b(hashes[start:end], digest_size=16).digest()
                if start < end
                else None
            )
            for start, end in pairwise(words.offsets)
        ]
        buckets = np.tile(
            np.arange(1, self.trees + 1, dtype=np.uint64), (len(texts), 1)
        )
        for level_hashes in self._signatures(
            words, hashes, self.meeting_prefix
        ).transpose(1, 0, 2):
            buckets = _mix_hash(buckets) + level_hashes
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * self.trees
        buckets = pa.ListArray.from_arrays(offsets, buckets.view(np.int64).ravel())
        return [pa.array(digests, pa.binary()), buckets]

    def links(self, texts: pa.Array, group_ids: np.ndarray) -> SimilarPairs:
        """Find the similar pairs among texts with different ``group_ids``.

        The search for each text starts at its longest matching prefixes and shortens them one level
        at a time, verifying each new candidate. It stops once the expected number of missed pairs,
        estimated from those found, is at most ``1 - recall``. A text with many borderline matches
        is therefore searched at prefixes shorter than ``meeting_prefix``.
        """
        words, num_texts = _words(texts), len(texts)
        tries = _SortedTries(self._signatures(words, _hash_words(words), self.depth))
        shingle_sets = _ShingleSets(*self._shingles(words, words.codes + 1))
        unchecked = group_ids[:, None] != group_ids[None, :]
        is_active = np.ones(num_texts, bool)
        pairs = SimilarPairs(np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        for prefix_len in range(self.depth, 0, -1):
            candidates = np.zeros_like(unchecked)
            for members in tries.branching_nodes(prefix_len):
                candidates[members[is_active[members], None], members] = True
            candidates = (candidates | candidates.T) & unchecked
            unchecked ^= candidates
            first, second = np.nonzero(np.triu(candidates))
            similarity = shingle_sets.jaccard(first, second)
            new_pairs = (
                values[similarity >= self.threshold]
                for values in (first, second, similarity)
            )
            pairs = SimilarPairs(*map(np.append, pairs, new_pairs))
            is_active &= unchecked.any(axis=1) & (
                self._missed(pairs, prefix_len, num_texts) > 1 - self.recall
            )
            if not is_active.any():
                break
        return pairs

    def _missed(
        self, pairs: SimilarPairs, prefix_len: int, num_texts: int
    ) -> np.ndarray:
        """Estimate false negatives per text from its found pairs plus one pair at the threshold."""
        miss_prob = self.miss(pairs.similarity, prefix_len)
        endpoints = np.append(pairs.first, pairs.second)
        expected_misses = np.bincount(
            endpoints, np.tile(miss_prob / (1 - miss_prob), 2), num_texts
        )
        return expected_misses + self.miss(self.threshold, prefix_len)

    @cached_property
    def _permutations(self) -> np.ndarray:
        """An odd multiplier for each level and tree, deterministic across machines."""
        seeds = np.arange(1, self.depth * self.trees + 1, dtype=np.uint64)
        return _mix_hash(_mix_hash(seeds)).astype(np.uint32)[:, None] | np.uint32(1)

    def _signatures(
        self, words: TokenizedTexts, word_hashes: np.ndarray, num_levels: int
    ) -> np.ndarray:
        """Compute MinHash signatures with shape (texts, levels, trees)."""
        shingles, offsets = self._shingles(words, word_hashes)
        shingle_hashes = np.zeros(len(shingles), np.uint64)
        for word_column in shingles.T:
            shingle_hashes = _mix_hash(shingle_hashes + word_column)
        shingle_hashes = shingle_hashes.astype(np.uint32) | np.uint32(1)

        permutations = self._permutations[: num_levels * self.trees]
        signatures = np.full(
            (len(offsets) - 1, len(permutations)), 2**32 - 1, np.uint32
        )
        for signature, (start, end) in zip(signatures, pairwise(offsets.tolist())):
            for batch_start in range(start, end, _SHINGLES_PER_BATCH):
                permuted = (
                    permutations
                    * shingle_hashes[
                        batch_start : min(batch_start + _SHINGLES_PER_BATCH, end)
                    ]
                )
                np.minimum(signature, permuted.min(axis=1), out=signature)
        return signatures.reshape(-1, num_levels, self.trees)

    def _shingles(
        self, words: TokenizedTexts, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one zero-padded row of word values per shingle, and the offsets of each text."""
        width, counts = self.shingle_words, words.counts
        padded = np.insert(values, np.repeat(words.offsets[1:], width), 0)
        starts = sizes_to_offsets(counts + width)[:-1]
        sizes = np.maximum(counts - width + 1, counts > 0)
        return sliding_window_view(padded, width)[
            concat_ranges(starts, starts + sizes)
        ], sizes_to_offsets(sizes)


class _SortedTries:
    """The signatures of all trees, sorted so that every trie node is a contiguous range."""

    def __init__(self, signatures: np.ndarray) -> None:
        num_texts, num_levels, num_trees = signatures.shape
        paths = signatures.transpose(1, 2, 0).reshape(num_levels, num_trees * num_texts)
        order = np.lexsort((*paths[::-1], np.repeat(np.arange(num_trees), num_texts)))
        self._texts = order % num_texts
        # Longest common prefix length between each signature and the next one in the same tree.
        self._shared = np.logical_and.accumulate(np.diff(paths[:, order]) == 0).sum(
            axis=0
        )
        self._shared[num_texts - 1 :: num_texts] = 0

    def branching_nodes(self, prefix_len: int) -> Iterator[np.ndarray]:
        """Yield the text indices under each node at this depth that has at least two children."""
        starts = np.flatnonzero(
            np.concatenate([[True], self._shared < prefix_len, [True]])
        )
        for node in np.unique(
            starts.searchsorted(np.flatnonzero(self._shared == prefix_len), "right")
        ):
            yield self._texts[starts[node - 1] : starts[node]]


class _ShingleSets:
    """The shingle set of each text, compared by exact words rather than by hashes.

    Each set is stored as its *edits*: its symmetric difference from the shingles present in most
    texts. Two sets differ exactly where their edits differ, so near-duplicates compare cheaply.
    """

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray) -> None:
        arrow_type = pa.binary(shingles[0].nbytes)
        buffers = [None, pa.py_buffer(shingles)]
        encoded = pa.Array.from_buffers(
            arrow_type, len(shingles), buffers
        ).dictionary_encode()
        vocab_size = len(encoded.dictionary)
        num_texts = len(offsets) - 1
        rows = np.repeat(np.arange(num_texts), np.diff(offsets))
        flat_indices = np.sort(rows * vocab_size + encoded.indices.to_numpy())
        rows, codes = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], vocab_size
        )
        self._sizes = np.bincount(rows, minlength=num_texts)
        rows, codes = _diff_from_majority(rows, codes, num_texts)
        self._n_edits = np.bincount(rows, minlength=num_texts)
        # Drop edits unique to one text, since they cannot contribute to any intersection.
        is_shared = np.bincount(codes)[codes] > 1
        self._codes = codes[is_shared]
        self._offsets = rows[is_shared].searchsorted(np.arange(num_texts + 1))
        self._width = vocab_size

    def jaccard(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Compute the exact Jaccard similarity of each pair. Pairs must be sorted by ``first``."""
        shared_edits = np.zeros(len(first), int)
        in_first = np.zeros(self._width, bool)
        for begin, end in pairwise(
            np.flatnonzero(np.diff(first, prepend=-1, append=-1))
        ):
            first_codes = self._codes[
                self._offsets[first[begin]] : self._offsets[first[begin] + 1]
            ]
            starts = self._offsets[second[begin:end]]
            ends = self._offsets[second[begin:end] + 1]
            in_first[first_codes] = True
            matches = in_first[self._codes[concat_ranges(starts, ends)]]
            shared_edits[begin:end] = segment_sums(
                matches, sizes_to_offsets(ends - starts), int
            )
            in_first[first_codes] = False
        sym_diff_size = self._n_edits[first] + self._n_edits[second] - 2 * shared_edits
        total_size = self._sizes[first] + self._sizes[second]
        return (total_size - sym_diff_size) / (total_size + sym_diff_size)


def _diff_from_majority(
    rows: np.ndarray, codes: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's symmetric difference from the codes present in most rows, sorted by row."""
    is_majority = 2 * np.bincount(codes) > num_rows
    majority_codes = np.flatnonzero(is_majority)
    in_majority = is_majority[codes]
    # Over half of these entries are present, so the dense matrix is smaller than 2 * len(codes).
    is_missing = np.ones((num_rows, len(majority_codes)), bool)
    is_missing[rows[in_majority], majority_codes.searchsorted(codes[in_majority])] = (
        False
    )
    missing_rows, missing_cols = np.nonzero(is_missing)
    rows = np.append(rows[~in_majority], missing_rows)
    codes = np.append(codes[~in_majority], majority_codes[missing_cols])
    order = np.argsort(rows, kind="stable")
    return rows[order], codes[order]


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_on_whitespace(pc.utf8_lower(texts))


def _hash_words(words: TokenizedTexts) -> np.ndarray:
    vocabulary = words.distinct.to_numpy(zero_copy_only=False)
    return pd.util.hash_array(vocabulary, categorize=False)[words.codes]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    product = values * _GOLDEN_RATIO_64
    return product ^ (product >> np.uint64(32))
