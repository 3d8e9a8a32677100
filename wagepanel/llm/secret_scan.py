"""Detect and redact credentials in a single pass, without a shuffle.

A single Aho-Corasick automaton searches for the keywords of all rules. Each rule's regex is
anchored at those candidate positions, and matches are then validated with the rule's checksum.
Nearly all text has no candidates and skips regex matching entirely.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagepanel.llm.batches import Kernel, apply_to_texts
from wagepanel.llm.columns import with_struct_fields
from wagepanel.llm.secret_rules import MIN_HEX_DIGITS, RULES, Rule

PLACEHOLDER = "[REDACTED]"

_HEX_FLAGS = bytes(chr(byte) in "0123456789abcdef" for byte in range(256))
_HEX_RUN = b"\x01" * MIN_HEX_DIGITS


class Span(NamedTuple):
    """The location of a secret, as code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_secrets(
    docs_df: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add a ``secrets`` column of (kind, start, end) spans, sorted by start and then rule order.

    Spans of the same kind are leftmost, non-overlapping matches; spans of different kinds may
    overlap. Null or empty text has no spans. All rows are preserved, including duplicates,
    regardless of their other columns. An existing ``secrets`` column is replaced.
    """

    def make_kernel() -> Kernel:
        scanner = Scanner(rules)
        return lambda texts: [[scanner.spans(text) for text in texts.to_pylist()]]

    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return with_struct_fields(docs_df, apply_to_texts(text_col, make_kernel, schema))


def redact_secrets(
    docs_df: DataFrame,
    text_col: str = "text",
    rules: Sequence[Rule] = RULES,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with a single placeholder.

    All rows and columns are preserved. Text without secrets, including null text, is unchanged.
    """

    def make_kernel() -> Kernel:
        scanner = Scanner(rules)

        def redact(texts: pa.Array) -> list:
            return [
                [
                    _redact_spans(text, scanner.spans(text), placeholder)
                    for text in texts.to_pylist()
                ]
            ]

        return redact

    redacted_text = apply_to_texts(text_col, make_kernel, "text string")["text"]
    return docs_df.withColumn(text_col, F.coalesce(redacted_text, F.col(text_col)))


class Scanner:
    """A secret scanner compiled from a set of detection rules."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._hex_rules = [
            rule_idx for rule_idx, rule in enumerate(rules) if not rule.keywords
        ]
        rules_by_keyword = defaultdict(list)
        for rule_idx, rule in enumerate(rules):
            for keyword in rule.keywords:
                rules_by_keyword[keyword].append(rule_idx)
        self._automaton = ahocorasick.Automaton()
        for keyword, rule_indices in rules_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword), rule_indices))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the spans of the secrets in ``text``.

        A match that fails validation still suppresses matches of the same rule starting inside it.
        """
        # Encode one byte per code point to preserve the original offsets.
        ascii_bytes = text.encode("ascii", "replace")
        ascii_text = ascii_bytes.decode()
        spans, next_start = [], [0] * len(self._rules)
        for start, rule_idx in sorted(self._hits(ascii_bytes)):
            if start >= next_start[rule_idx] and (
                match := self._patterns[rule_idx].match(ascii_text, start)
            ):
                next_start[rule_idx] = match.end()
                if self._rules[rule_idx].is_valid(match):
                    spans.append(Span(self._rules[rule_idx].kind, *match.span()))
        return spans

    def _hits(self, ascii_bytes: bytes) -> Iterator[tuple[int, int]]:
        """Yield the start offset and rule index of each candidate match."""
        if len(self._automaton):
            for last_pos, (length, rule_indices) in self._automaton.iter(
                ascii_bytes.lower().decode()
            ):
                yield from (
                    (last_pos + 1 - length, rule_idx) for rule_idx in rule_indices
                )
        hex_flags = ascii_bytes.translate(_HEX_FLAGS) + b"\x00"
        end = 0
        while (start := hex_flags.find(_HEX_RUN, end)) >= 0:
            yield from ((start, rule_idx) for rule_idx in self._hex_rules)
            end = hex_flags.find(b"\x00", start)


def _redact_spans(text: str, spans: Sequence[Span], placeholder: str) -> str | None:
    """Redact ``spans``. Return None if there are none, to avoid sending clean text to the JVM."""
    if not spans:
        return None
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
