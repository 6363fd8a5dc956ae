"""Vocabulary loading (``tokenizers`` JSON format) and pre-tokenization for byte-level BPE."""

import functools
import itertools
import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import tokenizers

from tallyframe.errors import InputError

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAX_BMP_CHARACTER = "￿"


@dataclass(frozen=True)
class Vocabulary:
    """Token IDs keyed by token bytes, merges in rank order, and special token IDs."""

    ids: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    specials: dict[str, int]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a byte-level BPE tokenizer, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(model.get, ["dropout", "ignore_merges", "end_of_word_suffix"]),
        *[
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        ],
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise InputError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file stores printable bytes as is and maps the rest to code points from U+0100 onward.
    non_printable_bytes = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    code_point_to_byte = {
        0x100 + index: byte for index, byte in enumerate(non_printable_bytes)
    }

    def to_bytes(token: str) -> bytes:
        return token.translate(code_point_to_byte).encode("latin-1")

    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return Vocabulary(
        ids={to_bytes(token): token_id for token, token_id in model["vocab"].items()},
        merges=[(to_bytes(left), to_bytes(right)) for left, right in merges],
        specials={token["content"]: token["id"] for token in added_tokens},
    )


class PreTokenizer:
    """Split text into contractions and runs of letters, digits, other symbols or whitespace.

    Character classes come from the tokenizers library, whose Unicode version differs from
    Python's. Ranges above U+FFFF are slow to match, so they are used only when the text needs them.
    """

    def __init__(self) -> None:
        char_classes = [_character_ranges(name) for name in (r"\p{L}", r"\p{N}", r"\s")]
        bmp_classes = [
            [span for span in spans if span[0] <= _MAX_BMP_CHARACTER]
            for spans in char_classes
        ]
        letters, digits, spaces = map("".join, char_classes)
        self._complete = _compile_pre_token_pattern(letters, digits, spaces)
        self._basic = _compile_pre_token_pattern(*map("".join, bmp_classes))
        self._needs_complete = re.compile(
            f"[^\0-{_MAX_BMP_CHARACTER}](?<=[{letters}{digits}])"
        )

    def split(self, text: str) -> list[str]:
        """Split ``text`` into pre-tokens that concatenate back to the input."""
        return (
            self._complete if self._needs_complete.search(text) else self._basic
        ).findall(text)


def _compile_pre_token_pattern(letters: str, digits: str, spaces: str) -> re.Pattern:
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{spaces}{letters}{digits}]+"
        f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    )


@functools.cache
def _character_ranges(character_class: str) -> list[str]:
    characters = "".join(
        map(chr, itertools.chain(range(0xD800), range(0xE000, 0x110000)))
    )
    normalizer = tokenizers.normalizers.Replace(
        tokenizers.Regex(f"[^{character_class}]+"), "\0"
    )
    runs = normalizer.normalize_str(characters).split("\0")
    return [f"{run[0]}-{run[-1]}" for run in runs if run]
