"""Tests for secret scanning. All keys, tokens and passwords here are fake and grant no access."""

import base64
import hashlib
import json
import re
import textwrap
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import collect_row_counts, create_corpus_df
from understudy.llm import queries
from understudy.llm.key_formats import detect_private_key_format
from understudy.llm.secret_scan import find_secrets, redacted, scan_secrets

REFERENCE_PATTERNS = {
    "assign": (
        r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_der(tag, *parts):
    body = b"".join(parts)
    return (
        bytes(
            [tag, len(body)] if len(body) < 128 else [tag, 0x82, *len(body).to_bytes(2)]
        )
        + body
    )


def integers(*values):
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    )


def encode_ssh_strings(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def armour(data, label="PRIVATE KEY", headers=""):
    return f"-----BEGIN {label}-----\n{headers}{textwrap.fill(encoded(data), 64)}\n-----END {label}-----"


def encoded(data):
    return base64.b64encode(data).decode()


def encode_jwt(header, *parts):
    parts = [json.dumps(header).encode(), *parts]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def confirmed(text):
    return [
        (kind, text[start:end])
        for kind, start, end, is_confirmed in find_secrets([text.encode()])[0]
        if is_confirmed
    ]


P = 2**127 - 1
Q = 2**89 - 1
FILLER = bytes(range(100, 132))
ALGORITHM = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
KEYS = {
    "rsa_key": encode_der(0x30, integers(0, P * Q, 65537, 5, P, Q, 7, 11, 13)),
    "dsa_key": encode_der(0x30, integers(0, 6 * P + 1, P, 4, 8, 9)),
    "ec_key": encode_der(0x30, integers(1), encode_der(4, FILLER)),
    "pkcs8_key": encode_der(
        0x30, integers(0), ALGORITHM, encode_der(4, encode_der(4, FILLER))
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, FILLER),
    ),
    "pkcs12_store": encode_der(
        0x30,
        integers(3),
        encode_der(
            0x30,
            encode_der(6, bytes.fromhex("2a864886f70d010701")),
            encode_der(4, FILLER),
        ),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(
        encode_ssh_strings(b"ssh-ed25519", FILLER),
        b"samesame" + encode_ssh_strings(b"ssh-ed25519", FILLER),
    ),
    "openpgp_key": bytes([0xC5, 192, 6, 4, 0, 0, 0, 1, 22])
    + FILLER * 6
    + bytes([0xB4, 2])
    + b"me",
}


@given(
    st.lists(
        st.sampled_from(
            [
                *"=: \"'é🙂\nſ",
                "ToKen",
                "api_key",
                "ecret",
                "AKIA",
                "0A1B2C3",
                "0a1b2c3d",
                "x/.-",
            ]
        )
    )
)
def test_unconfirmed_spans_match_reference_patterns(parts):
    text = "".join(parts)
    assert [
        finding[:3]
        for finding in find_secrets([text.encode()])[0]
        if not finding.confirmed
    ] == reference_spans(text)


@pytest.mark.parametrize("kind", KEYS)
@pytest.mark.parametrize(
    "write",
    [armour, encoded, bytes.hex, lambda data: armour(data).replace("\n", r"\n")],
)
def test_confirms_valid_key_once_and_rejects_truncated_key(kind, write):
    assert confirmed(f"é🙂 {write(KEYS[kind])} end") == [(kind, write(KEYS[kind]))]
    assert confirmed(write(KEYS[kind][:-1])) == []


def test_false_positives_are_not_confirmed():
    public_key = encode_der(0x30, ALGORITHM, encode_der(3, FILLER))
    wrong_modulus = encode_der(0x30, integers(0, P * Q + 2, 65537, 5, P, Q, 7, 11, 13))
    pem_blocks = map(armour, [public_key, wrong_modulus, FILLER * 4])
    assert confirmed(" ".join([*pem_blocks, "Supercalifragilistic" * 3])) == []


def test_jwts_are_confirmed_by_header():
    signed_token = encode_jwt({"alg": "HS256"}, b"{}", FILLER)
    encrypted_token = encode_jwt(
        {"alg": "dir", "enc": "x"}, b"", b"i" * 12, b"c", b"t" * 16
    )
    headers = {"alg": "HS512"}, {"alg": "none"}, {"type": "JWT"}, {"alg": [1, 2]}
    invalid_tokens = [encode_jwt(header, b"{}", FILLER) for header in headers]
    assert confirmed(" ".join([signed_token, *invalid_tokens, encrypted_token])) == [
        ("signed_token", signed_token),
        ("encrypted_token", encrypted_token),
    ]


def test_detects_secrets_in_nested_encodings():
    encoded_secrets = [
        encoded(armour(KEYS["ec_key"]).encode().hex().encode()),
        encoded(b"password=made-up-for-a-test"),
    ]
    legacy_pem = armour(
        FILLER * 2,
        "RSA PRIVATE KEY",
        "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n",
    )
    findings = confirmed(
        " ".join(
            [
                *encoded_secrets,
                legacy_pem,
                f"Basic {encoded(b'nobody:nothing')}",
                "Basic arithmetic",
            ]
        )
    )
    assert [kind for kind, _ in findings] == [
        "encoded_secret",
        "encoded_secret",
        "encrypted_key",
        "basic_login",
    ]


@given(st.sampled_from(list(KEYS.values())), st.integers(0, 60), st.binary(max_size=4))
def test_parsers_do_not_raise_on_corrupted_keys(key, offset, corrupt_bytes):
    assert detect_private_key_format(
        key[:offset] + corrupt_bytes + key[offset + len(corrupt_bytes) :]
    ) in [None, *KEYS]


def test_scan_and_redaction_handle_edge_case_rows(spark):
    line = "token=0123456789abcdef."
    padding = "a " * 1_000_000
    docs_df = create_corpus_df(
        spark, [(1, None), (None, ""), (2, line), (2, line), (3, padding + line)]
    )
    findings = (("assign", 0, 23, False), ("hex", 6, 22, False))
    shifted_findings = tuple(
        (kind, start + len(padding), end + len(padding), is_confirmed)
        for kind, start, end, is_confirmed in findings
    )
    assert collect_row_counts(scan_secrets(docs_df), "doc_id", "secrets") == {
        (1, ()): 1,
        (None, ()): 1,
        (2, findings): 2,
        (3, shifted_findings): 1,
    }
    assert collect_row_counts(docs_df, redacted()) == {
        (None,): 1,
        ("",): 1,
        ("[assign]",): 2,
        (f"{padding}[assign]",): 1,
    }
    assert scan_secrets(create_corpus_df(spark, [])).collect() == []


def test_query_counts_and_hashes_match_reference_spans(spark, tables):
    expected = Counter()
    for doc_id, text in (
        queries.documents(spark, tables).select("doc_id", "text").collect()
    ):
        spans = reference_spans(text or "")
        serialised_spans, counts = ",".join(
            ":".join(map(str, span)) for span in spans
        ), Counter(span[0] for span in spans)
        expected[
            doc_id,
            *(counts[kind] for kind in REFERENCE_PATTERNS),
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
        ] += 1
    assert (
        collect_row_counts(
            queries.secret_spans(spark, tables).drop("spans", "n_confirmed"), "*"
        )
        == expected
    )
