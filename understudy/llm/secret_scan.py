"""Scan texts for credentials, validating the structure of encoded ones before reporting them.

Three *base* patterns are reported on a match alone: a long value assigned to a name like ``password``,
an access key id, and a long run of hex digits. Armoured blocks, dot-separated tokens and runs of
base64 or hex are only *candidates*. A candidate is reported if it decodes to a structurally valid
private key or token (see `key_formats`), or to text that contains a secret.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from understudy.functions.columns import col
from understudy.llm.batches import make_text_udf
from understudy.llm.documents import text_bytes
from understudy.llm.key_formats import (
    from_base64,
    detect_private_key_format,
    detect_token_format,
)

BASE_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED_VALUE_LENGTH = 12
MAX_ENCODING_DEPTH = 3

FINDINGS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, confirmed: boolean>>"
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    confirmed: bool


class Detector(NamedTuple):
    """A candidate ``pattern``, a fast prefilter without false negatives (``gate``), and a classifier (``kind_of``)."""

    gate: str
    pattern: str
    kind_of: Callable[[re.Match, int], str | None]


def scan_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``secrets``: the findings (kind, start, end, confirmed) in each text, never the secret values.

    Spans cover the whole match, in code points, end exclusive. Findings of different kinds may overlap;
    they are sorted by start, with base kinds first on ties. Each input row yields one output row, and
    each text is scanned in full, independently and without a shuffle. Null or empty text has no findings,
    and empty input yields empty output. An existing ``secrets`` column is replaced; all others pass through.
    """
    return docs.withColumn(
        "secrets", make_text_udf(find_secrets, FINDINGS_TYPE)(text_bytes(text_column))
    )


def redacted(text_column: str = "text") -> Column:
    """Replace each finding with ``[kind]``, using the first kind where findings overlap. Nulls are preserved."""

    def redact_batch(texts: list[bytes]) -> list[str]:
        return [
            _redact(text.decode(errors="replace"), findings)
            for text, findings in zip(texts, find_secrets(texts))
        ]

    return when(
        col(text_column).isNotNull(),
        make_text_udf(redact_batch, "string")(text_bytes(text_column)),
    )


def find_secrets(texts: list[bytes], depth: int = 0) -> list[list[Finding]]:
    """Return the findings in each UTF-8 text. ``depth`` is the number of encoding layers already decoded."""
    findings_by_row = [[] for _ in texts]
    text_array = pa.array(texts, pa.binary())
    for prefilter, pattern, classify in DETECTORS:
        for row in np.flatnonzero(
            pc.match_substring_regex(text_array, prefilter).to_numpy(
                zero_copy_only=False
            )
        ):
            for match in re.finditer(
                pattern, texts[row].decode(errors="replace"), re.ASCII
            ):
                if kind := classify(match, depth):
                    findings_by_row[row].append(
                        Finding(kind, *match.span(), kind not in BASE_KINDS)
                    )
    return [_sort_and_deduplicate(findings) for findings in findings_by_row]


def _sort_and_deduplicate(findings: list[Finding]) -> list[Finding]:
    """Sort by start and drop confirmed findings nested in another, such as the base64 body of an armoured key."""
    deduplicated, confirmed_end = [], 0
    for finding in sorted(findings, key=lambda finding: finding.start):
        if not finding.confirmed or finding.end > confirmed_end:
            deduplicated.append(finding)
            confirmed_end = finding.end if finding.confirmed else confirmed_end
    return deduplicated


def _redact(text: str, findings: list[Finding]) -> str:
    def iter_parts() -> Iterator[str]:
        offset = 0
        for finding in findings:
            if finding.start >= offset:
                yield f"{text[offset : finding.start]}[{finding.kind}]"
            offset = max(offset, finding.end)
        yield text[offset:]

    return "".join(iter_parts())


def _classify_assignment(match: re.Match, depth: int) -> str | None:
    return "assign" if len(match[2]) >= MIN_ASSIGNED_VALUE_LENGTH else None


def _classify_decoded_bytes(data: bytes, depth: int) -> str | None:
    """Return the key format of decoded bytes, or ``encoded_secret`` if they contain a finding other than bare hex."""
    if kind := detect_private_key_format(data):
        return kind
    nested_findings = (
        find_secrets([data], depth + 1)[0] if depth < MAX_ENCODING_DEPTH else []
    )
    return (
        "encoded_secret"
        if any(finding.kind != "hex" for finding in nested_findings)
        else None
    )


def _classify_armoured_key(match: re.Match, depth: int) -> str | None:
    lines = [line.strip() for line in re.split(r"\\[nr]|[\n\r]", match[2])]
    data = from_base64(
        "".join(
            line
            for line in lines
            if ":" not in line and not re.fullmatch(r"=\S{4}", line)
        )
    )
    # A key with legacy PEM encryption can only be validated by its headers and cipher block alignment.
    if "Proc-Type: 4,ENCRYPTED" in lines and "PRIVATE KEY" in match[1]:
        return "encrypted_key" if len(data) >= 48 and len(data) % 8 == 0 else None
    return detect_private_key_format(data)


def _classify_basic_auth(match: re.Match, depth: int) -> str | None:
    return (
        "basic_login"
        if re.fullmatch(rb"[!-9;-~]+:[ -~]{4,}", from_base64(match[1]))
        else None
    )


DETECTORS = (
    Detector(
        r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=]",
        r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
        _classify_assignment,
    ),
    Detector("AKIA", r"AKIA[A-Z0-9]{14,}", lambda match, depth: "access"),
    Detector(r"[0-9a-f]{16}", r"[0-9a-f]{16,}", lambda match, depth: "hex"),
    Detector(
        "-----BEGIN ",
        r"-----BEGIN ([A-Z0-9 ]+)-----((?:[^-]++|-(?!----))*+)-----END \1-----",
        _classify_armoured_key,
    ),
    Detector(
        r"e[wy][\w-]{14}",
        r"(?<![\w-])e[wy][\w-]{14,}+(?:\.[\w-]*+\.[\w-]++){1,2}",
        lambda match, depth: detect_token_format(match[0]),
    ),
    Detector(
        r"Basic [\w+/]{8}", r"\bBasic ([A-Za-z0-9+/]{8,}={0,2})", _classify_basic_auth
    ),
    Detector(
        r"[0-9A-Fa-f]{40}",
        r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){20,}+",
        lambda match, depth: _classify_decoded_bytes(bytes.fromhex(match[0]), depth),
    ),
    Detector(
        r"[\w+/-]{26}",
        r"(?<![\w+/-])(?:(?:(?:[\w+/]{76}|[\w+/]{64})\r?\n)++[\w+/]*+|[\w+/-]{26,}+)={0,2}",
        lambda match, depth: _classify_decoded_bytes(from_base64(match[0]), depth),
    ),
)
