"""Rule-based license detection.

Each text is normalised to a sequence of words. A single Aho-Corasick keyword pass selects the candidate
rules from `license_rules`, and only those are evaluated. A match contained in another is dropped;
partial overlaps are resolved in favour of the higher-priority (earlier) rule.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from math import prod
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from understudy.llm.batches import make_text_udf
from understudy.llm.documents import with_derived_columns, text_bytes
from understudy.llm.license_rules import BASE_PHRASES, PATTERN_MACROS, TIERS

# Translation table: lowercase A-Z, keep digits, a-z and non-ASCII bytes, and map everything else to a space.
WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

BASE_CONFIDENCE = 0.3

REPORT_SCHEMA = (
    "n_words bigint, base array<struct<label: string, word: bigint>>, "
    "detections array<struct<label: string, first_word: bigint, end_word: bigint, confidence: double>>, "
    "labels array<string>, score double"
)


class Rule(NamedTuple):
    """A license detection rule. Unlabelled rules only suppress overlapping detections."""

    label: str | None
    keyword: str
    pattern: str
    confidence: float


class Match(NamedTuple):
    start: int
    end: int
    priority: int


def standard_rules() -> list[Rule]:
    """Parse the rules in `license_rules`, ordered from highest to lowest priority."""
    rules = []
    for table, confidence in TIERS:
        for line in table.strip().splitlines():
            label, keyword, pattern = (field.strip() for field in line.split("|", 2))
            pattern = re.sub(
                "|".join(PATTERN_MACROS),
                lambda match: PATTERN_MACROS[match[0]],
                pattern,
            )
            rules.append(
                Rule(None if label == "-" else label, keyword, pattern, confidence)
            )
    return rules


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] | None = None,
    phrases: Mapping[str, str] = BASE_PHRASES,
    text_column: str = "text",
) -> DataFrame:
    """Detect licenses and terms of use in each text. Positions are zero-based word indices, end-exclusive.

    Adds ``n_words``; ``base``, every occurrence (label, word) of the literal ``phrases``; ``detections``
    (label, first_word, end_word, confidence), the rule matches left after overlap resolution; ``labels``,
    the sorted labels from both; and ``score``, the confidence from 0 to 1 that at least one label applies.

    Returns one row per input row. Each text is scanned in full and independently, without a shuffle. Null
    or empty texts have no words and score 0, and empty input returns an empty DataFrame. For identical spans,
    the earlier rule takes precedence. Existing output columns are overwritten; other columns pass through.
    """
    scanner = Scanner(standard_rules() if rules is None else rules, phrases)
    schema = StructType.fromDDL(REPORT_SCHEMA)

    def find_licenses(texts: list[bytes]) -> list[tuple]:
        return list(map(scanner.report, texts))

    report_col = make_text_udf(find_licenses, schema.simpleString())(
        text_bytes(text_column)
    )
    return with_derived_columns(
        docs, report_col, lambda report: {name: report[name] for name in schema.names}
    )


class Scanner:
    """Matches literal phrases and prefilters rules by keyword using a single Aho-Corasick automaton."""

    def __init__(self, rules: Sequence[Rule], phrases: Mapping[str, str]) -> None:
        self.rules = rules
        self.phrases = {f" {phrase} ": label for phrase, label in phrases.items()}
        self.gated_by = defaultdict(list)
        for priority, rule in enumerate(rules):
            self.gated_by[rule.keyword].append(priority)
        self.keywords = ahocorasick.Automaton()
        for keyword in [*self.gated_by, *self.phrases]:
            self.keywords.add_word(keyword, keyword)
        self.keywords.make_automaton()

    def report(self, text: bytes) -> tuple:
        """Scan one text and return a tuple matching `REPORT_SCHEMA`."""
        words = text.translate(WORD_BYTES).split()
        normalised = b" ".join([b"", *words, b""]).decode(errors="replace")
        hits = list(self.keywords.iter(normalised))
        phrase_hits = sorted(
            (end + 1 - len(hit), self.phrases[hit])
            for end, hit in hits
            if hit in self.phrases
        )
        matches = resolve_overlaps(
            self._matches(normalised, {keyword for _, keyword in hits})
        )
        word_indices = _offsets_to_word_indices(
            normalised,
            [pos for pos, _ in phrase_hits]
            + [pos for match in matches for pos in match[:2]],
        )

        detections = [
            (rule.label, word_indices[start], word_indices[end], rule.confidence)
            for start, end, priority in matches
            if (rule := self.rules[priority]).label
        ]
        label_scores = {label: BASE_CONFIDENCE for _, label in phrase_hits}
        for label, _, _, confidence in detections:
            label_scores[label] = max(confidence, label_scores.get(label, 0))
        score = 1.0 - prod(1 - confidence for confidence in label_scores.values())
        return (
            len(words),
            [(label, word_indices[pos]) for pos, label in phrase_hits],
            detections,
            sorted(label_scores),
            score,
        )

    def _matches(self, text: str, keywords: Iterable[str]) -> Iterator[Match]:
        for keyword in keywords:
            for priority in self.gated_by.get(keyword, ()):
                for match in re.finditer(
                    f" (?:{self.rules[priority].pattern})(?= )", text, re.ASCII
                ):
                    yield Match(*match.span(), priority)


def resolve_overlaps(matches: Iterable[Match]) -> list[Match]:
    """Drop nested matches, resolve partial overlaps by priority, and return the rest sorted by position."""
    outermost = []
    for match in sorted(
        matches, key=lambda match: (match.start, -match.end, match.priority)
    ):
        if not outermost or match.end > outermost[-1].end:
            outermost.append(match)
    selected = []
    for match in sorted(outermost, key=lambda match: match.priority):
        index = bisect_left(selected, match)
        if all(
            other.end <= match.start or match.end <= other.start
            for other in selected[max(index - 1, 0) : index + 1]
        ):
            selected.insert(index, match)
    return selected


def _offsets_to_word_indices(text: str, space_offsets: Iterable[int]) -> dict[int, int]:
    """Map each given space offset in ``text`` to the index of the following word."""
    word_indices, previous = {0: 0}, 0
    for offset in sorted(space_offsets):
        word_indices[offset], previous = (
            word_indices[previous] + text.count(" ", previous, offset),
            offset,
        )
    return word_indices
