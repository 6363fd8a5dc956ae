"""Test secret scanning. All keys, tokens and passwords here are fake and grant no access."""

import base64
import json
import random
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    find_secret_spans,
)
from tests.llm.samples import documents, edge_case_documents
from tests.support import assert_rows, collect_values

RANDOM_BYTES = random.Random(6).randbytes


def encode_der(tag, *parts):
    content = b"".join(parts)
    length_bytes = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length_bytes + content


def integers(*values):
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    )


def encode_ssh_strings(*values):
    return b"".join(len(value).to_bytes(4) + value for value in values)


def url_safe(data):
    return base64.urlsafe_b64encode(data).decode().rstrip("=")


def make_jwt(header, signature_length):
    parts = [
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        RANDOM_BYTES(signature_length),
    ]
    return ".".join(map(url_safe, parts))


def find_confirmed_secrets(text):
    spans = [span for span in find_secret_spans(text) if span.kind not in PATTERN_KINDS]
    return [(kind, text[start:end]) for kind, start, end in spans]


P = int.from_bytes(RANDOM_BYTES(64))
Q = int.from_bytes(RANDOM_BYTES(64))
RSA = encode_der(0x30, integers(0, P * Q, 65537, P + Q, P, Q, 5, 6, 7))
ALGORITHM = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d010101")), encode_der(5)
)
CIPHER = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")), encode_der(0x30)
)
OPENSSH = (
    b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"") + (1).to_bytes(4)
)
KEYS = {
    "rsa_key": RSA,
    "dsa_key": encode_der(0x30, integers(0, P, Q, 3, 4, 5)),
    "ec_key": encode_der(
        0x30,
        integers(1),
        encode_der(4, RANDOM_BYTES(32)),
        encode_der(0xA0, encode_der(6, b"\x2a")),
    ),
    "pkcs8_key": encode_der(0x30, integers(0), ALGORITHM, encode_der(4, RSA)),
    "encrypted_key": encode_der(0x30, CIPHER, encode_der(4, RANDOM_BYTES(200))),
    "openssh_key": OPENSSH + encode_ssh_strings(RANDOM_BYTES(51), RANDOM_BYTES(136)),
}
INVALID_KEYS = {
    "public key": encode_der(
        0x30, ALGORITHM, encode_der(3, b"\0", encode_der(0x30, integers(P * Q, 65537)))
    ),
    "wrong modulus": encode_der(0x30, integers(0, P * Q + 2, 65537, 3, P, Q, 5, 6, 7)),
    "cut off": RSA[:-9],
    "inner length too long": encode_der(
        0x30, integers(1), b"\x04\x40", RANDOM_BYTES(32)
    ),
    "picture": b"\x89PNG" + RANDOM_BYTES(300),
}


@pytest.mark.parametrize("kind", KEYS)
def test_detects_private_keys_in_every_encoding(kind):
    key = KEYS[kind]
    lines = textwrap.wrap(base64.b64encode(key).decode(), 64)
    wrapped = [line_break.join(lines) for line_break in ("", "\n", "\r\n    ", "\\n")]
    for encoded in [*wrapped, url_safe(key), key.hex().upper()]:
        assert find_confirmed_secrets(f"clé: {encoded}\nRegards") == [(kind, encoded)]
    assert find_confirmed_secrets(f'"-----\\n{wrapped[3]}\\n-----END"') == [
        (kind, wrapped[3])
    ]


@pytest.mark.parametrize("name", INVALID_KEYS)
def test_ignores_data_that_is_not_a_valid_private_key(name):
    data = INVALID_KEYS[name]
    assert (
        find_confirmed_secrets(f"{base64.b64encode(data).decode()} {data.hex()}") == []
    )


def test_jwt_requires_valid_algorithm_and_matching_signature_length():
    token = make_jwt({"typ": "JWT", "alg": "HS256"}, 32)
    assert find_confirmed_secrets(f"Bearer {token}.") == [("signed_token", token)]
    for header, signature_length in [
        ({"alg": "HS256"}, 40),
        ({"alg": ["x"]}, 32),
        ({"other": "field"}, 32),
    ]:
        assert find_confirmed_secrets(make_jwt(header, signature_length)) == []


def test_scans_encoded_text_recursively():
    encoded_once = base64.b64encode(b"user=nobody; password = made-up-value")
    for encoded in (
        encoded_once.decode(),
        base64.b64encode(encoded_once).decode(),
        encoded_once.hex(),
    ):
        assert find_confirmed_secrets(f"({encoded})") == [("encoded_secret", encoded)]
    assert (
        find_confirmed_secrets(
            base64.b64encode(b"a sentence that is nothing but prose").decode()
        )
        == []
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                "ToKen",
                "api_key",
                "ſecret",
                "=",
                ": ",
                '"',
                "abc",
                "é",
                "AKIA",
                "0123456789",
                "\\n",
            ]
        ),
        max_size=30,
    ).map("".join)
)
def test_pattern_spans_are_leftmost_matches_meeting_min_length(text):
    name_pattern = "(password|passwd|secret|token|api_?key)"
    patterns = [
        (f"(?ai){name_pattern}[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
        ("AKIA[A-Z0-9]+", 0, 20),
        ("[0-9a-f]+", 0, 24),
    ]
    expected = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in zip(PATTERN_KINDS, patterns)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    actual = [span for span in find_secret_spans(text) if span.kind in PATTERN_KINDS]
    assert actual == sorted(expected, key=lambda span: span[1])


def test_finds_and_redacts_secrets_in_long_documents(spark):
    filler = "𝒜 word " * 50_000
    secrets = [f"token={'ab' * 12}", "PASSWD: 123456", "AKIA" + "X" * 16, url_safe(RSA)]
    secrets.append(make_jwt({"alg": "ES256"}, 64))
    docs = documents(spark, [f"{filler}{secret} end" for secret in secrets])
    for row in find_secrets(docs).collect():
        assert list(map(tuple, row.secrets)) == find_secret_spans(row.text)
        assert row.secrets[0].start == len(filler)
    assert set(collect_values(redact_secrets(docs), "text")) == {
        f"{filler}[SECRET] end"
    }


def test_edge_case_rows_have_no_secrets_and_are_unchanged(spark):
    docs = edge_case_documents(spark, "secrets")
    assert collect_values(find_secrets(docs), "secrets") == [[]] * docs.count()
    assert_rows(redact_secrets(docs), docs.collect())
    assert find_secrets(docs.limit(0)).isEmpty()
