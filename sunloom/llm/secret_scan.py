"""Secret detection in text, using three regex patterns and structural validation of encoded keys and tokens.

Most base64 in a corpus is images, digests and certificates, so each candidate is decoded and parsed,
and is reported only if it is a well-formed private key or signed token. The scan requires no shuffle.
"""

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from sunloom.llm.key_formats import is_signed_token, private_key_kind
from sunloom.llm.words import map_in_chunks

# Kinds reported on a regex match alone, with their minimum lengths. The capture group is the secret.
_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]"""
_PATTERNS = {
    "assign": (
        re.compile(_ASSIGNMENT_PATTERN + r""" *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
PATTERN_KINDS = tuple(_PATTERNS)

# Candidates that need validation. The shortest key is 40 base64 characters, and the shortest signature is 43.
_PEM_BLOCK_PATTERN = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----((?:[^-]++|-(?!----))*+)-----END \1-----"
)
_PEM_FILLER_PATTERN = re.compile(r"^[\w-]+: .*$|\\[nr]|[\s\"',>#]", re.MULTILINE)
_ENCRYPTED_PEM_PATTERN = re.compile(
    r"Proc-Type: 4,ENCRYPTED\s+DEK-Info: [A-Z0-9-]+,((?:[0-9A-F]{16}){1,2})\s"
)
_BASE64_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{40,}+={0,2}")
_HEX_PATTERN = re.compile(r"[0-9A-Fa-f]{60,}+")
_JWT_PATTERN = re.compile(
    r"(?<![\w-])(?=(([\w-]{12,}+)\.[\w-]*+\.([\w-]{43,}+)))", re.ASCII
)
# Every reportable secret matches this prefilter. Arrow uses it to skip most texts, many times faster than Python.
_PREFILTER_PATTERN = (
    _ASSIGNMENT_PATTERN + r"|-----BEGIN |AKIA|[0-9a-f]{24}|[A-Za-z0-9+/_-]{40}"
)

Span = tuple[str, int, int]


def find_secrets(documents: DataFrame, whole_assignments: bool = False) -> DataFrame:
    """Scan the ``text`` column and add a ``secrets`` column, replacing any existing column of that name.

    The column lists (``kind``, ``start``, ``end``) spans, sorted by start. Offsets are 0-based code points,
    end exclusive. The kinds are ``PATTERN_KINDS``, which sort first on ties, plus the validated kinds
    ``signed_token``, ``rsa_key``, ``dsa_key``, ``ec_key``, ``pkcs8_key``, ``encrypted_key`` and ``openssh_key``.
    Validated kinds are also detected inside nested base64 or hex encodings. Spans of different kinds may
    overlap. An assignment's span covers its value, or starts at the keyword if ``whole_assignments`` is set.

    Null and empty texts have no secrets, long texts are scanned in full, and duplicate rows are scanned independently.
    """
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    )

    def scan_chunk(texts: pa.Array) -> pa.Array:
        prefilter_matches = pc.match_substring_regex(
            texts, _PREFILTER_PATTERN
        ).to_pylist()
        pairs = zip(texts, prefilter_matches)
        return pa.array(
            (
                scan_text(text.as_py(), whole_assignments) if should_scan else []
                for text, should_scan in pairs
            ),
            spans_type,
        )

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan_secrets(texts: pa.Array) -> pa.Array:
        return map_in_chunks(scan_chunk, texts)

    return documents.withColumn("secrets", scan_secrets("text"))


def redacted(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each group of overlapping secret spans with a single mask. Null text stays null."""

    def redact_text(text: str | None, spans: list[dict] | None) -> str | None:
        if not text or not spans:
            return text
        parts, max_end = [], 0
        for span in spans:
            if span["start"] >= max_end:
                parts += [text[max_end : span["start"]], mask]
            max_end = max(max_end, span["end"])
        return "".join([*parts, text[max_end:]])

    def redact_chunk(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    @arrow_udf("string")
    def redact_secrets(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return map_in_chunks(redact_chunk, texts, spans)

    return redact_secrets(text, secrets)


def scan_text(text: str, whole_assignments: bool = False) -> list[Span]:
    """Return the secret spans in a single text, sorted by start offset."""
    pattern_spans = [
        (kind, *match.span(0 if whole_assignments else 1))
        for kind, (pattern, min_length) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    return sorted(
        [*pattern_spans, *_find_validated_secrets(text)], key=lambda span: span[1]
    )


def _find_validated_secrets(text: str) -> Iterator[Span]:
    """Yield the candidates that decode and parse, skipping any contained in an earlier span."""
    max_end = 0
    for kind, start, end in sorted(
        _find_candidates(text), key=lambda span: (span[1], -span[2])
    ):
        if kind and end > max_end:
            yield kind, start, end
            max_end = end


def _find_candidates(text: str) -> Iterator[tuple[str | None, int, int]]:
    for match in _PEM_BLOCK_PATTERN.finditer(text):
        yield _classify_pem_block(match[1], match[2]), *match.span()
    for match in _JWT_PATTERN.finditer(text):
        if is_signed_token(_decode_base64(match[2]), _decode_base64(match[3])):
            yield "signed_token", *match.span(1)
    for match in _BASE64_PATTERN.finditer(text):
        yield _classify_decoded_bytes(_decode_base64(match[0])), *match.span()
    for match in _HEX_PATTERN.finditer(text):
        yield (
            None
            if len(match[0]) % 2
            else _classify_decoded_bytes(bytes.fromhex(match[0]))
        ), *match.span()


def _classify_pem_block(label: str, body: str) -> str | None:
    """Return the key kind, if any. Legacy encrypted keys can only be validated by header and cipher block alignment."""
    data = _decode_base64(_PEM_FILLER_PATTERN.sub("", body))
    if label.endswith("PRIVATE KEY") and (
        header := _ENCRYPTED_PEM_PATTERN.search(body)
    ):
        return (
            "encrypted_key" if data and len(data) % (len(header[1]) // 2) == 0 else None
        )
    return private_key_kind(data)


def _classify_decoded_bytes(data: bytes) -> str | None:
    """Return the key kind of the bytes or, if they are ASCII text, the kind of the first validated secret in them."""
    if kind := private_key_kind(data):
        return kind
    return (
        next((kind for kind, _, _ in _find_validated_secrets(data.decode())), None)
        if data.isascii()
        else None
    )


def _decode_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    unpadded = encoded.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), "-_", validate=True
        )
    except ValueError:
        return b""
