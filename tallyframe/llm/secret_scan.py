"""Credential detection and redaction, with structural validation.

Three kinds are reported on a regex match alone: assignments such as ``password = ...``, access key
ids and long lower-case hex strings. Any other base64 or hex string is only a candidate. It is
decoded and reported if the bytes are a private key, a signed token, or text that itself contains a
secret. This avoids false positives on images, public keys and certificates.
"""

import base64
import itertools
import math
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.sql_text import column
from tallyframe.llm import key_formats
from tallyframe.llm.batches import apply_text_udf, with_struct_fields

PATTERN_KINDS = ("assign", "access", "hex")
PLACEHOLDER = "[SECRET]"

_SECRET_NAME_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]"""
_ASSIGNMENT_PATTERN = re.compile(
    _SECRET_NAME_PATTERN + r""" *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{16,}")
_LONG_HEX_PATTERN = re.compile("[0-9a-f]{24,}")
_SIGNED_TOKEN_PATTERN = re.compile(
    r"(?<![\w-])(?=(e[wy][\w-]{14,}+)\.[\w-]*+\.([\w-]{43,}))", re.ASCII
)
_PRINTABLE_PATTERN = re.compile(rb"[\t\n\r -~]*")

# Prefilter: every secret contains a match, so one linear scan rules out most texts.
_CANDIDATE_PATTERN = _SECRET_NAME_PATTERN + "|[A-Za-z0-9+/_-]{20}"

# A literal or JSON-escaped line break inside an encoded key, plus any indentation.
_LINE_BREAK_PATTERN = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*"

# Exceeds the hex-encoded length of the largest key in use (16,384-bit RSA).
_MAX_KEY_CHARS = 65_536

_SPANS_SCHEMA = "secrets array<struct<kind: string, start: long, end: long>>"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


class SecretSpan(NamedTuple):
    """A secret's kind and location, as zero-based code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a secrets column of ``SecretSpan`` structs, which is empty for null or empty text.

    Spans may overlap. They are sorted by start; on a tie the ``PATTERN_KINDS`` come first, in the
    order listed. An assignment's span runs from the name to the end of the value.

    Texts are scanned in full. Duplicate rows are preserved, an existing secrets column is replaced,
    and empty input gives empty output.
    """

    def scan(texts: pa.Array) -> list[pa.Array]:
        spans = [[] for _ in range(len(texts))]
        for row, candidate_text in _iter_candidate_texts(texts):
            spans[row] = find_secret_spans(candidate_text)
        return [pa.array(spans, pa.list_(_SPAN_TYPE))]

    return with_struct_fields(
        docs, apply_text_udf(docs, text, scan, _SPANS_SCHEMA), "secrets"
    )


def redact_secrets(
    docs: DataFrame, text: str = "text", placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret with ``placeholder``, merging overlapping spans.

    Null texts, texts without secrets and all other columns are unchanged.
    """

    def redact(texts: pa.Array) -> list[pa.Array]:
        redacted = [None] * len(texts)
        for row, candidate_text in _iter_candidate_texts(texts):
            if spans := find_secret_spans(candidate_text):
                redacted[row] = placeholder.join(
                    _iter_text_outside_spans(candidate_text, spans)
                )
        return [pa.array(redacted, pa.string())]

    redacted_col = apply_text_udf(docs, text, redact, "text string")["text"]
    return docs.withColumn(text, F.coalesce(redacted_col, column(text)))


def find_secret_spans(text: str) -> list[SecretSpan]:
    """Return the secret spans in a single text, sorted by start offset."""
    assignments = [
        m for m in _ASSIGNMENT_PATTERN.finditer(text) if len(m[1]) >= _MIN_VALUE_LENGTH
    ]
    matches_by_kind = (
        assignments,
        _ACCESS_KEY_PATTERN.finditer(text),
        _LONG_HEX_PATTERN.finditer(text),
    )
    spans = [
        SecretSpan(kind, *m.span())
        for kind, matches in zip(PATTERN_KINDS, matches_by_kind)
        for m in matches
    ]
    for token in _SIGNED_TOKEN_PATTERN.finditer(text):
        if key_formats.is_signed_token(
            _decode_base64(token[1]), _decode_base64(token[2])
        ):
            spans.append(SecretSpan("signed_token", token.start(), token.end(2)))
    for encoding in _ENCODINGS:
        spans += encoding.confirmed_spans(text)
    return sorted(spans, key=lambda span: span.start)


class _Encoding:
    """A binary-to-text encoding in which each digit represents ``bits_per_digit`` bits."""

    def __init__(
        self, digit_pattern: str, bits_per_digit: int, decode: Callable[[str], bytes]
    ) -> None:
        # A candidate encodes at least 15 bytes, enough to recognise the start of a key.
        self._candidate = re.compile(f"{digit_pattern}{{{8 * 15 // bits_per_digit},}}")
        self._wrapped = re.compile(
            f"{digit_pattern}++(?:{_LINE_BREAK_PATTERN}{digit_pattern}++)*+"
        )
        self._next_digit = re.compile(f"(?:{_LINE_BREAK_PATTERN})?{digit_pattern}=?=?")
        self._bits = bits_per_digit
        self._decode = decode

    def confirmed_spans(self, text: str) -> Iterator[SecretSpan]:
        """Yield spans for candidates that decode to a private key or text containing a secret."""
        confirmed_until = decoded_until = 0
        for candidate in self._candidate.finditer(text):
            start = candidate.start()
            start += text.startswith("\\n", start - 1, start + 1)
            if start < confirmed_until:
                continue
            span = self._key_at(text, start)
            if span is None and start >= decoded_until:
                wrapped_match = self._wrapped.match(text, start)
                decoded_until = wrapped_match.end()
                span = self._hidden_secret(text, start, decoded_until)
            span = span or self._hidden_secret(text, start, candidate.end())
            if span:
                confirmed_until = span.end
                yield span

    def _key_at(self, text: str, start: int) -> SecretSpan | None:
        prefix = self._wrapped.match(text, start, start + 32)[0]
        if not self._bytes_of(prefix).startswith(key_formats.KEY_PREFIXES):
            return None
        encoded = self._wrapped.match(text, start, start + _MAX_KEY_CHARS)[0]
        key = key_formats.parse_private_key(self._bytes_of(encoded))
        return key and SecretSpan(key.kind, start, self._end_of(text, start, key.size))

    def _hidden_secret(self, text: str, start: int, end: int) -> SecretSpan | None:
        # Decoding shortens the text, so the recursion terminates.
        printable = _PRINTABLE_PATTERN.match(self._bytes_of(text[start:end]))[0]
        if any(span.kind != "hex" for span in find_secret_spans(printable.decode())):
            return SecretSpan(
                "encoded_secret", start, self._end_of(text, start, len(printable))
            )
        return None

    def _bytes_of(self, encoded: str) -> bytes:
        return self._decode(re.sub(_LINE_BREAK_PATTERN, "", encoded))

    def _end_of(self, text: str, start: int, n_bytes: int) -> int:
        """Return the end offset of the digits that encode ``n_bytes`` bytes, including padding."""
        last_digit = math.ceil(8 * n_bytes / self._bits) - 1
        return next(
            itertools.islice(self._next_digit.finditer(text, start), last_digit, None)
        ).end()


def _decode_base64(digits: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, ignoring any trailing partial byte."""
    return base64.urlsafe_b64decode(
        digits[: len(digits) - (len(digits) % 4 == 1)] + "=="
    )


def _decode_hex(digits: str) -> bytes:
    return bytes.fromhex(digits[: len(digits) // 2 * 2])


_ENCODINGS = (
    _Encoding("[A-Za-z0-9+/_-]", 6, _decode_base64),
    _Encoding("[0-9A-Fa-f]", 4, _decode_hex),
)


def _iter_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, _CANDIDATE_PATTERN))
    return zip(rows.to_pylist(), texts.take(rows).to_pylist())


def _iter_text_outside_spans(text: str, spans: list[SecretSpan]) -> Iterator[str]:
    """Yield the text before, between and after ``spans``, which must be sorted by start."""
    position = 0
    for span in spans:
        if span.start >= position:
            yield text[position : span.start]
        position = max(position, span.end)
    yield text[position:]
