"""Detect private keys and signed tokens by validating the structure of their decoded bytes.

Every parser requires all nested lengths to add up exactly, so false positives on random bytes are very unlikely.
"""

import base64
import json
import re

# ASN.1 tags.
INTEGER = 0x02
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
CONSTRUCTED = 0x20
MAX_NESTING_DEPTH = 16

# DER-encoded OID prefixes for password-based encryption (PKCS #5, #12), and the OID for PKCS #7 data.
PASSWORD_SCHEMES = bytes.fromhex("2a864886f70d0105"), bytes.fromhex(
    "2a864886f70d010c01"
)
PKCS7_DATA = bytes.fromhex("2a864886f70d010701")

OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature lengths in bytes for each algorithm in RFC 7518 and RFC 8037.
SIGNATURE_BYTES = {
    "HS256": {32},
    "HS384": {48},
    "HS512": {64},
    "ES256": {64},
    "ES256K": {64},
    "ES384": {96},
    "ES512": {132},
    "EdDSA": {64, 114},
    **{
        f"{scheme}{bits}": range(128, 2049)
        for scheme in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding and line breaks. Return empty bytes if invalid."""
    encoded = re.sub(r"\\[nr]|\s", "", text).rstrip("=")
    try:
        return base64.b64decode(
            encoded + "=" * (-len(encoded) % 4), altchars=b"-_", validate=True
        )
    except ValueError:
        return b""


def detect_private_key_format(data: bytes) -> str | None:
    """Return the private key format of ``data``, or None for anything else, including public keys and certificates."""
    try:
        if data.startswith(OPENSSH_MAGIC):
            return _detect_openssh_key(data[len(OPENSSH_MAGIC) :])
        return (
            _detect_der_key(data) if data[0] == SEQUENCE else _detect_openpgp_key(data)
        )
    except (ValueError, IndexError):
        return None


def detect_token_format(token: str) -> str | None:
    """Classify a JWT as signed (JWS) or encrypted (JWE). Return None unless its segments match a valid header."""
    header, *segments = map(from_base64, token.split("."))
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return None
    if not isinstance(fields, dict) or not isinstance(fields.get("alg"), str):
        return None
    if len(segments) == 2 and len(segments[1]) in SIGNATURE_BYTES.get(
        fields["alg"], ()
    ):
        return "signed_token"
    if (
        len(segments) == 4
        and "enc" in fields
        and len(segments[1]) in (12, 16)
        and len(segments[3]) in (16, 24, 32)
    ):
        return "encrypted_token"
    return None


def _read_bytes(data: bytes, offset: int, length: int) -> tuple[bytes, int]:
    if offset + length > len(data):
        raise ValueError("a length runs past the end")
    return data[offset : offset + length], offset + length


def _parse_der_elements(data: bytes, depth: int = 0) -> list[tuple[int, bytes | list]]:
    """Parse DER into (tag, content) pairs. Constructed elements are parsed recursively into nested lists."""
    if depth > MAX_NESTING_DEPTH:
        raise ValueError("nested too deeply")
    elements, offset = [], 0
    while offset < len(data):
        (tag, length), offset = _read_bytes(data, offset, 2)
        if length & 0x80:
            length_bytes, offset = _read_bytes(data, offset, length & 0x7F)
            length = int.from_bytes(length_bytes)
        body, offset = _read_bytes(data, offset, length)
        elements.append(
            (tag, _parse_der_elements(body, depth + 1) if tag & CONSTRUCTED else body)
        )
    return elements


def _detect_der_key(data: bytes) -> str | None:
    ((_, fields),) = _parse_der_elements(data)
    tags, bodies = map(list, zip(*fields))
    version, *values = [
        int.from_bytes(body) for tag, body in fields if tag == INTEGER
    ] or [None]
    if (
        tags == [INTEGER] * 9
        and version == 0
        and values[0] == values[3] * values[4] > 1
    ):
        return "rsa_key"
    if (
        tags == [INTEGER] * 6
        and version == 0
        and values[1] > 1
        and values[0] % values[1] == 1
    ):
        return "dsa_key"
    if (
        tags[:2] == [INTEGER, OCTET_STRING]
        and version == 1
        and 20 <= len(bodies[1]) <= 72
    ):
        return "ec_key"
    if (
        tags[:3] == [INTEGER, SEQUENCE, OCTET_STRING]
        and version in (0, 1)
        and bodies[1][0][0] == OBJECT_ID
    ):
        return "pkcs8_key" if len(_parse_der_elements(bodies[2])) == 1 else None
    if tags == [SEQUENCE, OCTET_STRING] and bodies[0][0][0] == OBJECT_ID:
        return "encrypted_key" if bodies[0][0][1].startswith(PASSWORD_SCHEMES) else None
    if (
        tags[:2] == [INTEGER, SEQUENCE]
        and version == 3
        and bodies[1][0] == (OBJECT_ID, PKCS7_DATA)
    ):
        return "pkcs12_store"
    return None


def _read_ssh_string(data: bytes, offset: int) -> tuple[bytes, int]:
    length_bytes, offset = _read_bytes(data, offset, 4)
    return _read_bytes(data, offset, int.from_bytes(length_bytes))


def _detect_openssh_key(data: bytes) -> str | None:
    """Detect the OpenSSH key layout: cipher, KDF name and options, one public key, then the private section.

    An unencrypted private section must start with two matching check integers and the public key's type.
    """
    cipher, offset = _read_ssh_string(data, 0)
    for _ in ("derivation", "options"):
        _, offset = _read_ssh_string(data, offset)
    n_keys, offset = _read_bytes(data, offset, 4)
    public, offset = _read_ssh_string(data, offset)
    private, offset = _read_ssh_string(data, offset)
    is_valid = (
        cipher != b"none"
        or private[:4] == private[4:8]
        and _read_ssh_string(private, 8)[0] == _read_ssh_string(public, 0)[0]
    )
    return (
        "openssh_key"
        if is_valid and int.from_bytes(n_keys) == 1 and offset == len(data)
        else None
    )


def _detect_openpgp_key(data: bytes) -> str | None:
    """Detect OpenPGP packets (RFC 9580) that span ``data`` exactly and start with a secret key of a known version."""
    packets, offset = [], 0
    while offset < len(data):
        header, offset = data[offset], offset + 1
        if header < 0x80:
            return None
        if header < 0xC0:
            tag, (length_bytes, offset) = header >> 2 & 0x0F, _read_bytes(
                data, offset, 1 << (header & 3)
            )
            length = int.from_bytes(length_bytes)
        else:
            tag, (length_bytes, offset) = header & 0x3F, _read_bytes(
                data,
                offset,
                1 if data[offset] < 192 else 2 if data[offset] < 255 else 5,
            )
            length = int.from_bytes(length_bytes[-4:]) - (0xC000 - 192) * (
                len(length_bytes) == 2
            )
        body, offset = _read_bytes(data, offset, length)
        packets.append((tag, body))
    tag, body = packets[0]
    return (
        "openpgp_key"
        if tag == 5 and len(body) > 38 and body[0] in (4, 5, 6) and 1 <= body[5] <= 28
        else None
    )
