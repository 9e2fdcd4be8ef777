"""Detect and redact credentials by matching known formats and high-entropy strings."""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sessionscore.llm.rows import select_texts, unwrap_with_text, wrap_rows
from sessionscore.llm.tasks import make_arrow_udf


class Span(NamedTuple):
    """A detected secret's kind and code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Format:
    """A regex whose capture ``group`` is a secret if it has at least ``min_length`` characters.

    The reported span covers that group, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    whole_match: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield Span(
                    self.kind, *match.span(0 if self.whole_match else self.group)
                )


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet with its sliding window size and entropy threshold in bits per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        """Regex matching candidates: runs of at least ``window`` characters from the alphabet."""
        return f"[{self.alphabet}]{{{self.window},}}"

    def spans(self, text: str, allow_list: Sequence[str]) -> Iterator[Span]:
        for match in re.finditer(self.pattern, text):
            if not any(re.search(pattern, match[0]) for pattern in allow_list):
                for start, end in find_high_entropy_ranges(
                    match[0], self.window, self.min_bits
                ):
                    yield Span(self.kind, match.start() + start, match.start() + end)


# Credential assignments, cloud access key ids, and long hexadecimal strings.
FORMATS = (
    Format(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Format("access", r"AKIA[A-Z0-9]{14,}"),
    Format("hex", r"[0-9a-f]{16,}"),
)

# Each threshold is two to three standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=20, min_bits=2.9),
    CharacterClass("entropy_upper", "A-Z0-9", window=20, min_bits=3.35),
    CharacterClass("entropy_mixed", "A-Za-z0-9+/_-", window=20, min_bits=3.7),
)

# Entropy candidates matching any of these patterns are skipped as false positives.
ALLOW_LIST = (
    # Words and numbers, alone or joined into a path or identifier.
    r"\A(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)?(?:[/_+-](?:[A-Z]?[a-z]++|[A-Z]++)?[0-9]*+)*+\Z",
    # Camel case identifiers.
    r"\A[a-z]*+(?:[A-Z][a-z]{2,}+)++[0-9]*+\Z",
    # UUIDs.
    r"(?i)\A[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\Z",
    # Placeholders and sequential letters or digits.
    r"(?i)example|placeholder|abcdefgh|01234567",
)

PLACEHOLDER = "[SECRET]"

# Entropy is summed in this fixed-point unit so rounding error does not grow as the window slides.
_ENTROPY_UNIT = 2.0**-32


def find_high_entropy_ranges(
    candidate: str, window: int, min_bits: float
) -> list[list[int]]:
    """Return the maximal ranges covered by windows with at least ``min_bits`` of Shannon entropy.

    The entropy is ``log2(window) - sum(c * log2(c)) / window`` over the character counts ``c``.
    Sliding the window changes only two counts, so the sum is updated in constant time.
    """
    terms = [
        round(count * math.log2(count or 1) / _ENTROPY_UNIT)
        for count in range(window + 1)
    ]
    deltas = [after - before for before, after in pairwise(terms)]
    max_total = (math.log2(window) - min_bits) * window / _ENTROPY_UNIT
    counts, total, ranges = defaultdict(int), 0, []
    for end, char_in in enumerate(candidate, 1):
        start = end - window
        if start > 0:
            char_out = candidate[start - 1]
            counts[char_out] -= 1
            total -= deltas[counts[char_out]]
        total += deltas[counts[char_in]]
        counts[char_in] += 1
        if start >= 0 and total <= max_total:
            if ranges and start <= ranges[-1][1]:
                ranges[-1][1] = end
            else:
                ranges.append([start, end])
    return ranges


@dataclass(frozen=True)
class SecretScanner:
    """A set of secret detection rules. The allow-list never suppresses known-format matches."""

    formats: Sequence[Format] = FORMATS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allowed: Sequence[str] = ALLOW_LIST

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's spans, sorted by start offset and then by format and class order."""
        spans_by_row = [[] for _ in range(len(texts))]
        for fmt in self.formats:
            for row, text in _prefilter_texts(texts, fmt.pattern):
                spans_by_row[row] += fmt.spans(text)
        for char_class in self.classes:
            for row, text in _prefilter_texts(texts, char_class.pattern):
                spans_by_row[row] += char_class.spans(text, self.allowed)
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _prefilter_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Return matching ``(index, text)`` pairs. Arrow skips non-matches much faster than ``re``."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start > cursor or not parts:
            parts += [text[cursor : span.start], placeholder]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of ``(kind, start, end)`` structs, for every row.

    Spans of different kinds may overlap. Null or empty text has no spans. Rows are scanned
    independently without a shuffle, so duplicate rows and null ids are reported like any others.
    """
    scan_udf = make_arrow_udf(
        docs.sparkSession,
        scanner.scan,
        "array<struct<kind: string, start: long, end: long>>",
    )
    return select_texts(docs).select("doc_id", scan_udf("text").alias("spans"))


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret with ``placeholder``, merging overlapping or adjacent spans.

    All rows and all other columns are preserved. Null text stays null.
    """

    def redact_batch(texts: pa.Array) -> list[str]:
        findings = zip(texts.to_pylist(), scanner.scan(texts))
        return [_redact_spans(text, spans, placeholder) for text, spans in findings]

    redact_udf = make_arrow_udf(docs.sparkSession, redact_batch, "string")
    return unwrap_with_text(wrap_rows(docs), redact_udf("text"))
