"""Vectorized word tokenization that avoids creating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the index of each word in ``vocabulary``, or -1 if it is not found."""
        return (
            pc.index_in(self.distinct, vocabulary).fill_null(-1).to_numpy()[self.codes]
        )


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split each text on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_lists.offsets.to_numpy().astype(int),
    )


def split_on_ascii_delimiters(texts: pa.Array, digits: bool = True) -> TokenizedTexts:
    """Extract runs of ASCII letters (lowercased), non-ASCII characters and, optionally, digits."""
    word_bytes = (string.ascii_letters + string.digits * digits).encode()
    translation_table = bytes(
        byte if byte in word_bytes or byte > 0x7F else 0x20 for byte in range(256)
    ).lower()
    data, offsets = to_utf8_buffer(texts)
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(
        data.translate(translation_table)
    )
    return split_on_whitespace(pa.StringArray.from_buffers(len(texts), *buffers))


def split_on_non_letters(texts: pa.Array) -> TokenizedTexts:
    """Extract lowercased runs of letters and combining marks, in any script."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]", " ")
    return split_on_ascii_delimiters(pc.utf8_lower(cleaned), digits=False)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets in that buffer."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        int
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]
