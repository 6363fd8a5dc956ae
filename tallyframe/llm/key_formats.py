"""Structural checks that distinguish private keys and signed tokens from random bytes."""

import json
from typing import NamedTuple

# DER tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30

# Encoded OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Leading bytes of every key format that ``parse_private_key`` supports.
KEY_PREFIXES = (bytes([_SEQUENCE]), _OPENSSH_MAGIC)

# The signature sizes, in bytes, of the JSON Web Signature algorithms.
_SIGNATURE_SIZES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(64, 2049)
    ),
}


class KeyInfo(NamedTuple):
    """A key's type and its encoded size in bytes."""

    kind: str
    size: int


class _MalformedKeyError(ValueError):
    """The bytes do not have the expected structure."""


def parse_private_key(data: bytes) -> KeyInfo | None:
    """Parse the private key at the start of ``data``, or return None if there is none.

    Public keys and certificates are not secrets, so they also return None.
    """
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return KeyInfo("openssh_key", _parse_openssh_key_size(data))
        tag, content, size = _parse_der_element(data, 0)
        return (
            KeyInfo(_detect_der_key_kind(content), size) if tag == _SEQUENCE else None
        )
    except _MalformedKeyError:
        return None


def is_signed_token(header: bytes, signature: bytes) -> bool:
    """Return whether the signature length matches the algorithm named in the JSON header."""
    try:
        return len(signature) in _SIGNATURE_SIZES[json.loads(header)["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def _detect_der_key_kind(sequence: bytes) -> str:
    tags, values = _parse_der_elements(sequence)
    if tags[:9] == [_INTEGER] * 9:
        version, modulus, _, _, p, q = map(int.from_bytes, values[:6])
        if version <= 1 and p * q > 1 and modulus % (p * q) == 0:
            return "rsa_key"
    elif tags == [_INTEGER] * 6 and values[0] == b"\0":
        return "dsa_key"
    elif (
        tags[:2] == [_INTEGER, _OCTETS]
        and values[0] == b"\1"
        and 20 <= len(values[1]) <= 72
    ):
        return "ec_key"
    elif tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS] and values[0] in (b"\0", b"\1"):
        if (
            _parse_algorithm_oid(values[1])
            and len(_parse_der_elements(values[2])[0]) == 1
        ):
            return "pkcs8_key"
    elif tags == [_SEQUENCE, _OCTETS] and _parse_algorithm_oid(values[0]).startswith(
        _PBE_OID_PREFIXES
    ):
        return "encrypted_key"
    raise _MalformedKeyError


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    tags, values = _parse_der_elements(identifier)
    return values[0] if tags[:1] == [_OBJECT_ID] else b""


def _parse_der_elements(content: bytes) -> tuple[list[int], list[bytes]]:
    """Parse the tags and values of consecutive DER elements, which must fill ``content`` exactly."""
    tags, values, offset = [], [], 0
    while offset < len(content):
        tag, value, offset = _parse_der_element(content, offset)
        tags.append(tag)
        values.append(value)
    return tags, values


def _parse_der_element(data: bytes, offset: int) -> tuple[int, bytes, int]:
    (tag, length), offset = _read_bytes(data, offset, 2)
    if length > 0x7F:
        length_bytes, offset = _read_bytes(data, offset, length - 0x80)
        length = int.from_bytes(length_bytes)
    return tag, *_read_bytes(data, offset, length)


def _parse_openssh_key_size(data: bytes) -> int:
    """Return the key's size by skipping its cipher, KDF, KDF options, public and private keys."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            length_bytes, offset = _read_bytes(data, offset, 4)
            _, offset = _read_bytes(data, offset, int.from_bytes(length_bytes))
        return offset

    key_count_bytes, offset = _read_bytes(data, skip_strings(len(_OPENSSH_MAGIC), 3), 4)
    return skip_strings(offset, int.from_bytes(key_count_bytes) + 1)


def _read_bytes(data: bytes, offset: int, size: int) -> tuple[bytes, int]:
    if offset + size > len(data):
        raise _MalformedKeyError
    return data[offset : offset + size], offset + size
