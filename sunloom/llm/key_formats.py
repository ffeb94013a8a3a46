"""Structural validation of decoded bytes to detect private keys and signed tokens."""

import json
import re

# ASN.1 tags, and the expected tag order in the outer sequence of each private key format.
_SEQUENCE, _IS_CONSTRUCTED = 0x30, 0x20
_RSA_TAGS = b"\x02" * 9
_DSA_TAGS = b"\x02" * 6
_EC_TAGS_PATTERN = re.compile(rb"\x02\x04\xa0?\xa1?")
_PKCS8_TAGS_PATTERN = re.compile(rb"\x02\x30\x04\xa0?\x81?")
_ENCRYPTED_PKCS8_TAGS = b"\x30\x04"
# OIDs of the PKCS #5 and PKCS #12 password-based encryption schemes, without the final arc.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Valid JWT signature lengths in bytes, by algorithm.
_SIGNATURE_BYTES = {
    **{f"HS{bits}": (bits // 8,) for bits in (256, 384, 512)},
    **{
        f"{scheme}{bits}": range(128, 2049)
        for scheme in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    **{
        "ES256": (64,),
        "ES256K": (64,),
        "ES384": (96,),
        "ES512": (132,),
        "EdDSA": (64, 114),
    },
}


def private_key_kind(data: bytes) -> str | None:
    """Return the key type if all of ``data`` is a private key, else None (e.g. for public keys and certificates)."""
    try:
        return (
            _openssh_key_kind(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _der_key_kind(data)
        )
    except ValueError:
        return None


def is_signed_token(header: bytes, signature: bytes) -> bool:
    """Return whether the header is a JSON object naming a signing algorithm that matches the signature length."""
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and len(signature) in _SIGNATURE_BYTES.get(
        str(fields.get("alg")), ()
    )


def _der_key_kind(data: bytes) -> str | None:
    outer_tags, (body,) = _parse_der_elements(memoryview(data))
    if outer_tags[0] != _SEQUENCE:
        return None
    _check_nested_lengths(body)
    tags, fields = _parse_der_elements(body)
    if tags.startswith(_RSA_TAGS):
        _, modulus, _, _, p, q = map(int.from_bytes, fields[:6])
        return "rsa_key" if p > 1 and q > 1 and modulus % (p * q) == 0 else None
    if tags == _DSA_TAGS and fields[0] == b"\0":
        return "dsa_key"
    if _EC_TAGS_PATTERN.fullmatch(tags) and fields[0] == b"\1":
        return "ec_key"
    if _PKCS8_TAGS_PATTERN.fullmatch(tags) and fields[0] in (b"\0", b"\1"):
        return (
            "pkcs8_key"
            if _parse_algorithm_oid(fields[1])
            and len(_parse_der_elements(fields[2])[0]) == 1
            else None
        )
    if tags == _ENCRYPTED_PKCS8_TAGS and _parse_algorithm_oid(fields[0]).startswith(
        _PBE_OID_PREFIXES
    ):
        return "encrypted_key"
    return None


def _parse_algorithm_oid(identifier: memoryview) -> bytes:
    tags, fields = _parse_der_elements(identifier)
    return bytes(fields[0]) if tags.startswith(b"\x06") else b""


def _check_nested_lengths(data: memoryview) -> None:
    pending = [data]
    while pending:
        pending += [
            content
            for tag, content in zip(*_parse_der_elements(pending.pop()))
            if tag & _IS_CONSTRUCTED
        ]


def _parse_der_elements(data: memoryview) -> tuple[bytes, list[memoryview]]:
    """Parse all of ``data`` as consecutive DER elements and return their tags and contents."""
    tags, contents = bytearray(), []
    while data:
        (tag, length), data = _read_bytes(data, 2)
        if length & 0x80:
            length_bytes, data = _read_bytes(data, length & 0x7F)
            length = int.from_bytes(length_bytes)
        content, data = _read_bytes(data, length)
        tags.append(tag)
        contents.append(content)
    return bytes(tags), contents


def _openssh_key_kind(data: bytes) -> str | None:
    remaining = memoryview(data)[len(_OPENSSH_MAGIC) :]
    cipher, remaining = _read_string(remaining)
    for _ in ("key derivation", "its options"):
        _, remaining = _read_string(remaining)
    n_keys, remaining = _read_bytes(remaining, 4)
    for _ in range(int.from_bytes(n_keys)):
        public_key, remaining = _read_string(remaining)
        _read_string(public_key)
    private_blob, remaining = _read_string(remaining)
    # An unencrypted private section starts with two identical 4-byte check integers.
    is_valid = len(private_blob) >= 8 and (
        cipher != b"none" or (private_blob[:4] == private_blob[4:8] and not remaining)
    )
    return "openssh_key" if is_valid else None


def _read_string(data: memoryview) -> tuple[memoryview, memoryview]:
    length, data = _read_bytes(data, 4)
    return _read_bytes(data, int.from_bytes(length))


def _read_bytes(data: memoryview, length: int) -> tuple[memoryview, memoryview]:
    if length > len(data):
        raise ValueError("a length reaches past the end of the data")
    return data[:length], data[length:]
