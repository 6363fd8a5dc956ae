"""Streaming byte-pair encoding (BPE) and decoding, with memory use independent of text length.

For a given merge list, later bytes can only affect earlier tokens within a bounded distance, the
sufficient lookahead (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A token
that ends at least that far before the end of the input read so far is final and emitted at once.
"""

import codecs
import re
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa

from tallyframe.errors import InputError
from tallyframe.llm.vocabulary import PreTokenizer, Vocabulary

_REMEMBERED_PRE_TOKENS = 300_000
_MAX_CACHED_PRE_TOKEN_LENGTH = 64

# The last two characters of a run are enough to resume matching, and never form a contraction.
_RUN_CONTEXT = 2

_NO_MERGE = 2**30 - 1


def compute_lookahead(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return how many trailing bytes can be tokenized differently when more text is appended.

    The unstable suffix grows left by one token whenever a merge could join that token with an
    unstable one. The next merge to extend it must have a later rank and a right operand built on
    that token. The lookahead is the byte length of the longest such chain.
    """
    left_child: dict[bytes, bytes] = {}
    lookaheads: dict[bytes, int] = {}
    for left, right in merges:
        undefined_parts = [
            part for part in (left, right) if len(part) > 1 and part not in left_child
        ]
        if undefined_parts or left + right in left_child:
            raise InputError(
                "Each token must be made by one merge, before any merge that uses it"
            )
        unstable_length, token = 0, right
        while token:
            unstable_length = max(unstable_length, lookaheads.get(token, 0))
            token = left_child.get(token)
        lookaheads[left] = max(lookaheads.get(left, 0), len(left) + unstable_length)
        left_child[left + right] = left
    return max(lookaheads.values(), default=0)


class StreamingEncoder:
    """Encode a text stream into token IDs, packed as little-endian 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids, merges = vocabulary.ids, vocabulary.merges
        self.lookahead = compute_lookahead(merges)
        self._byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._merged_ids = [ids[left + right] for left, right in merges]
        self._sizes = {token_id: len(token) for token, token_id in ids.items()}
        self._pre_tokenizer = PreTokenizer()
        self._special_ids = vocabulary.specials
        special_tokens = sorted(vocabulary.specials, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._longest_special = max(map(len, special_tokens), default=1)

    def encode(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Yield the packed token IDs of the concatenated ``chunks``, regardless of chunk boundaries.

        Only a few pending characters and the unstable bytes of the incomplete pre-token are
        buffered between chunks.
        """
        pending_text, unstable_bytes = "", b""
        for text, terminator_ids in self._between_specials(chunks):
            pre_tokens = self._pre_tokenizer.split(pending_text + text)
            pending_text = (
                _pop_incomplete_suffix(pre_tokens) if terminator_ids is None else ""
            )
            if unstable_bytes and pre_tokens:
                yield self._finish(unstable_bytes + pre_tokens.pop(0).encode())
                unstable_bytes = b""
            yield b"".join(map(self._ids_of, pre_tokens))
            if terminator_ids:
                yield terminator_ids
            elif len(pending_text) > 2 * _RUN_CONTEXT:
                prefix = pending_text[:-_RUN_CONTEXT]
                pending_text = pending_text[-_RUN_CONTEXT:]
                ids, unstable_bytes = self._stable_tokens(
                    unstable_bytes + prefix.encode()
                )
                yield _pack_ids(ids)

    def _between_specials(
        self, chunks: Iterable[str]
    ) -> Iterator[tuple[str, bytes | None]]:
        """Split on special tokens, yielding each text segment with its terminator's packed ID.

        The terminator is None if the segment continues, and empty at the end of the stream.
        """
        carryover = ""
        for chunk, next_chunk in pairwise(chain(chunks, [None])):
            text, position = carryover + chunk, 0
            safe_end = len(text) - (
                0 if next_chunk is None else self._longest_special - 1
            )
            for match in self._special.finditer(text):
                if match.start() < safe_end:
                    yield text[position : match.start()], _pack_ids(
                        [self._special_ids[match[0]]]
                    )
                    position = match.end()
            safe_end = max(safe_end, position)
            yield text[position:safe_end], b"" if next_chunk is None else None
            carryover = text[safe_end:]

    @cached_property
    def _ids_of(self) -> Callable[[str], bytes]:
        return _TokenIdCache(self._finish).__getitem__

    def _finish(self, data: bytes) -> bytes:
        """Encode the remaining bytes of a complete pre-token as packed IDs."""
        ids, unstable_bytes = (
            self._stable_tokens(data) if len(data) > self.lookahead else ([], data)
        )
        return _pack_ids(ids + self._merge(unstable_bytes))

    def _stable_tokens(self, data: bytes) -> tuple[list[int], bytes]:
        """Return a partial pre-token's stable IDs and leftover bytes, using a sliding window."""
        ids, window, stride = [], b"", self.lookahead + 1
        for position in range(0, len(data), stride):
            window += data[position : position + stride]
            for token_id in self._merge(window) if len(window) > self.lookahead else ():
                if len(window) - self._sizes[token_id] < self.lookahead:
                    break
                ids.append(token_id)
                window = window[self._sizes[token_id] :]
        return ids, window

    def _merge(self, data: bytes) -> list[int]:
        """Repeatedly apply the lowest-ranked merge, leftmost first, until none applies."""
        get_rank = self._ranks.get
        ids = list(map(self._byte_ids.__getitem__, data))
        ranks = list(map(get_rank, pairwise(ids), repeat(_NO_MERGE)))
        while ranks and (rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(rank)
            del ids[index], ranks[index]
            ids[index] = merged_id = self._merged_ids[rank]
            if index:
                ranks[index - 1] = get_rank((ids[index - 1], merged_id), _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((merged_id, ids[index + 1]), _NO_MERGE)
        return ids


class StreamingDecoder:
    """Decode a stream of token IDs into a text stream."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokens = {token_id: token for token, token_id in vocabulary.ids.items()}
        tokens |= {
            token_id: text.encode() for text, token_id in vocabulary.specials.items()
        }
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
        )

    def decode(self, chunks: Iterable[Sequence[int] | np.ndarray]) -> Iterator[str]:
        """Yield characters as soon as they are complete, replacing invalid bytes with U+FFFD.

        A token may end mid-character, so an incremental UTF-8 decoder buffers up to three bytes
        between chunks. Unknown IDs are skipped.
        """
        utf8_decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for ids in chunks:
            yield utf8_decoder.decode(self._bytes_of(np.asarray(ids, np.int64)))
        yield utf8_decoder.decode(b"", final=True)

    def _bytes_of(self, ids: np.ndarray) -> bytes:
        tokens = self._tokens.take(ids[(ids >= 0) & (ids < len(self._tokens))])
        _, _, data_buffer = tokens.buffers()
        return data_buffer[: tokens.total_values_length].to_pybytes()


class _TokenIdCache(dict[str, bytes]):
    """Bounded cache of the packed IDs of short pre-tokens, populated on first access.

    Frequent pre-tokens tend to appear early, so the newer half is evicted when the cache is full.
    """

    def __init__(self, encode_fn: Callable[[bytes], bytes]) -> None:
        super().__init__()
        self._ids_of = encode_fn

    def __missing__(self, pre_token: str) -> bytes:
        ids = self._ids_of(pre_token.encode())
        if len(pre_token) <= _MAX_CACHED_PRE_TOKEN_LENGTH:
            if len(self) == _REMEMBERED_PRE_TOKENS:
                for _ in range(_REMEMBERED_PRE_TOKENS // 2):
                    self.popitem()
            self[pre_token] = ids
        return ids


def _pop_incomplete_suffix(pre_tokens: list[str]) -> str:
    """Pop the last pre-token and any partial contraction, since more input could change them."""
    suffix = pre_tokens.pop() if pre_tokens else ""
    if len(suffix) == 1 and pre_tokens[-1:] == ["'"]:
        return pre_tokens.pop() + suffix
    return suffix


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
