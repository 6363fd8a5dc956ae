"""Token counting under a unigram model, with Viterbi scores memoised in a trie.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts
its distinct pre-tokens into a trie and computes the forward score of every node once. The final
score and token count of each pre-token are cached, so counting a document is a sum of lookups.
"""

import math
from collections import deque
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyframe.errors import InputError
from tallyframe.llm.batches import apply_text_udf, with_struct_fields
from tallyframe.llm.vocabulary import PreTokenizer, read_vocabulary

# A score packs two values into one integer: the cost (-log p in units of 1 / _LOG_PROB_SCALE) in
# the high bits and the token count in the low bits. Sums are exact, and the minimum score is the
# most likely segmentation, with ties broken by fewest tokens.
_LOG_PROB_SCALE = 2**20
_COUNT_RANGE = 2**32

# The trie is cleared when it reaches this many nodes.
_MAX_TRIE_NODES = 600_000


def count_tokens(
    docs: DataFrame,
    log_probabilities: Mapping[bytes, float] | None = None,
    text: str = "text",
) -> DataFrame:
    """Add n_tokens and log_prob, the length and log probability of the most likely segmentation.

    ``log_probabilities`` maps each piece to its log probability and must cover all 256 single
    bytes; it defaults to ``build_zipf_model()``. Pieces never cross pre-token boundaries, and
    special tokens are treated as ordinary text. Ties go to the segmentation with the fewest tokens.
    Both columns are 0 for null or empty text.

    Texts are counted in full. Duplicate rows are preserved, existing columns with the output names
    are replaced, and empty input gives empty output.
    """
    model = UnigramModel(
        build_zipf_model() if log_probabilities is None else log_probabilities
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "n_tokens long, log_prob double"
    counts = apply_text_udf(
        docs, text, lambda texts: broadcast_model.value.count(texts), schema
    )
    return with_struct_fields(docs, counts, "n_tokens", "log_prob")


def build_zipf_model(tokenizer: str | None = None) -> dict[bytes, float]:
    """Build a unigram model from a byte-level BPE vocabulary, without training.

    The vocabulary is ordered by descending frequency, so Zipf's law maps ids to probabilities.
    Ranks are offset by 256 because the single bytes come first and are not ordered by frequency.
    """
    weights = {
        piece: 1 / (rank + 256)
        for piece, rank in read_vocabulary(tokenizer).ids.items()
    }
    total = math.fsum(weights.values())
    return {piece: math.log(weight / total) for piece, weight in weights.items()}


class UnigramModel:
    """Piece scores, plus a trie that each worker process builds lazily from them."""

    def __init__(self, log_probabilities: Mapping[bytes, float]) -> None:
        if any(bytes([byte]) not in log_probabilities for byte in range(256)):
            raise InputError("A unigram model needs a piece for each single byte")
        self._scores = {
            piece: round(-log_probability * _LOG_PROB_SCALE) * _COUNT_RANGE + 1
            for piece, log_probability in log_probabilities.items()
        }
        self._pre_tokenizer = PreTokenizer()

    @cached_property
    def trie(self) -> "PreTokenTrie":
        """The per-process cache of pre-token scores."""
        return PreTokenTrie(self._scores)

    def count(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token count and log probability of each text."""
        get_score = self.trie.__getitem__
        split = self._pre_tokenizer.split
        totals = [sum(map(get_score, split(text))) for text in texts.to_pylist()]
        costs, counts = np.array([divmod(total, _COUNT_RANGE) for total in totals]).T
        return [counts, -costs / _LOG_PROB_SCALE]


class PreTokenTrie(dict):
    """Maps each pre-token to its final score, computing and inserting it on a cache miss."""

    def __init__(
        self, piece_scores: Mapping[bytes, int], most_nodes: int = _MAX_TRIE_NODES
    ) -> None:
        super().__init__()
        self._most_nodes = most_nodes
        # Maps node id + byte to the child node: its id (a multiple of 256), its forward score, and
        # the length of its longest suffix that is a prefix of some piece.
        self.nodes: dict[int, tuple[int, int, int]] = {}
        # For each piece prefix, store (-length, score) of every piece that is a suffix of it.
        prefixes = {
            piece[:end] for piece in piece_scores for end in range(1, len(piece) + 1)
        }
        self._endings = {
            prefix: tuple(
                (offset, piece_scores[prefix[offset:]])
                for offset in range(-len(prefix), 0)
                if prefix[offset:] in piece_scores
            )
            for prefix in prefixes
        }
        self._longest_piece = max(map(len, piece_scores))

    def __missing__(self, pre_token: str) -> int:
        nodes = self.nodes
        endings = self._endings
        data = pre_token.encode()
        if len(nodes) >= self._most_nodes:
            nodes.clear()
            self.clear()
        node = score = suffix_length = 0
        path_scores = deque([score], self._longest_piece)
        for end, byte in enumerate(data, 1):
            child = nodes.get(node + byte)
            if child is None:
                suffix_length += 1
                while (pieces := endings.get(data[end - suffix_length : end])) is None:
                    suffix_length -= 1
                best_score = min(
                    [
                        path_scores[offset] + piece_score
                        for offset, piece_score in pieces
                    ]
                )
                child = 256 * (len(nodes) + 1), best_score, suffix_length
                if len(nodes) < self._most_nodes:
                    nodes[node + byte] = child
            node, score, suffix_length = child
            path_scores.append(score)
        self[pre_token] = score
        return score
