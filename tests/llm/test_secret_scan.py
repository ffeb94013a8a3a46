"""Tests for secret scanning. All keys, tokens and passwords are synthetic and grant no access."""

import base64
import hashlib
import random
import re
import textwrap

import pytest
from pyspark.sql.functions import col
from sunloom.llm.key_formats import private_key_kind
from sunloom.llm.secret_scan import PATTERN_KINDS, find_secrets, redacted, scan_text
from tests.llm.corpora import make_documents, sample_rows
from tests.support import tuples


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def integers(*values: int) -> list[bytes]:
    return [
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    ]


def encode_length_prefixed(*values: bytes) -> bytes:
    return b"".join(len(value).to_bytes(4) + value for value in values)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(data: bytes, label: str = "PRIVATE KEY", header: str = "") -> str:
    return f"-----BEGIN {label}-----\n{header}{textwrap.fill(b64(data), 64)}\n-----END {label}-----"


def make_jwt(header: bytes, signature_length: int) -> str:
    parts = (header, b'{"sub":"nobody"}', RANDOM_BYTES[:signature_length])
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


RANDOM_BYTES = random.Random(0).randbytes(256)
P, Q = 2**521 - 1, 2**607 - 1
ED25519 = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
KEYS = {
    "rsa_key": encode_der(0x30, *integers(0, P * Q, 65_537, 7, P, Q, 7, 7, 7)),
    "dsa_key": encode_der(0x30, *integers(0, P, 11, 2, Q, 5)),
    "ec_key": encode_der(
        0x30,
        *integers(1),
        encode_der(4, RANDOM_BYTES[:32]),
        encode_der(0xA0, encode_der(6, RANDOM_BYTES[:8])),
    ),
    "pkcs8_key": encode_der(
        0x30, *integers(0), ED25519, encode_der(4, encode_der(4, RANDOM_BYTES[:32]))
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, RANDOM_BYTES),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_length_prefixed(
        encode_length_prefixed(b"ssh-ed25519", RANDOM_BYTES[:32]),
        b"same" * 2 + RANDOM_BYTES[:64],
    ),
}


def find_confirmed_secrets(text: str) -> list[tuple]:
    return [
        (kind, text[start:end])
        for kind, start, end in scan_text(text)
        if kind not in PATTERN_KINDS
    ]


@pytest.mark.parametrize("kind", KEYS)
def test_detects_keys_in_all_encodings_and_rejects_invalid_lengths(kind):
    key = KEYS[kind]
    json_escaped = encode_pem(key).replace("\n", "\\n")
    for encoded in (
        b64(key),
        key.hex(),
        key.hex().upper(),
        encode_pem(key),
        json_escaped,
        b64(encode_pem(key).encode()),
    ):
        assert find_confirmed_secrets(f"é😀 {encoded} end") == [(kind, encoded)]
    assert not any(private_key_kind(key[:length]) for length in range(len(key)))
    assert find_confirmed_secrets(f"{encode_pem(key[:-1])} {b64(key + b'x')}") == []


def test_jwt_requires_signing_algorithm_and_matching_signature_length():
    signed_token = make_jwt(b'{"alg":"HS256","typ":"JWT"}', 32)
    assert (
        find_confirmed_secrets(f"Bearer {signed_token}. see.also.{signed_token}")
        == [("signed_token", signed_token)] * 2
    )
    for header in (
        b'{"alg":"HS512"}',
        b'{"alg":"none"}',
        b'{"alg":["HS256"]}',
        b'["alg","HS256"]',
        b"[" * 200_000,
    ):
        assert find_confirmed_secrets(make_jwt(header, 32)) == []


def test_detects_legacy_encrypted_key_by_header_and_block_alignment():
    header = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'AB' * 16}\n\n"
    valid_pem, truncated_pem = (
        encode_pem(data, "RSA PRIVATE KEY", header)
        for data in (RANDOM_BYTES, RANDOM_BYTES[:-1])
    )
    assert find_confirmed_secrets(f"{valid_pem}\n{truncated_pem}") == [
        ("encrypted_key", valid_pem)
    ]


def test_ignores_non_secrets_and_handles_corrupted_keys():
    public_key = encode_der(0x30, ED25519, encode_der(3, b"\0", RANDOM_BYTES[:32]))
    wrong_modulus = encode_der(0x30, *integers(0, P * Q + 2, 65_537, 7, P, Q, 7, 7, 7))
    for data in (RANDOM_BYTES, public_key, wrong_modulus, b"just some words " * 9):
        assert (
            find_confirmed_secrets(f"{b64(data)} {data.hex()} {encode_pem(data)}") == []
        )
    rng = random.Random(1)
    for key in [*KEYS.values()] * 500:
        corrupted_key = bytearray(key)
        corrupted_key[rng.randrange(min(len(key), 60))] = rng.randrange(256)
        assert private_key_kind(bytes(corrupted_key)) in (None, *KEYS)


def reference_pattern_matches(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (match.start(), order, kind, match.end())
        for order, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_redaction_handles_nulls_long_texts_duplicates_and_conflicting_columns(spark):
    filler = "a.-----BEGIN X----- " * 50_000 + "z" * 500_000
    overlapping = f"token={KEYS['ec_key'].hex()} and secret: hunter22."
    rows = [
        (1, None),
        (2, ""),
        (3, overlapping),
        (3, overlapping),
        (None, f"{filler} {encode_pem(KEYS['rsa_key'])}"),
    ]
    result_df = find_secrets(make_documents(spark, rows, "secrets"))
    assert tuples(
        result_df.select(
            "doc_id", "secrets.kind", redacted(col("text"), col("secrets"))
        )
    ) == [
        (1, [], None),
        (2, [], ""),
        *[
            (
                3,
                ["assign", "hex", "ec_key", "assign"],
                "token=[SECRET] and secret: [SECRET]",
            )
        ]
        * 2,
        (None, ["rsa_key"], f"{filler} [SECRET]"),
    ]
    assert find_secrets(make_documents(spark, [])).isEmpty()


def test_redacts_all_secrets_in_large_dump(spark):
    # The password is a dummy value.
    result_df = find_secrets(
        make_documents(spark, [(1, "é password=hunter22\n" * 200_000)])
    )
    assert (
        result_df.select(redacted(col("text"), col("secrets"))).first()[0]
        == "é password=[SECRET]\n" * 200_000
    )
