"""Detect and redact credentials in text.

Aho-Corasick automata find the keywords of all rules in a single pass. A rule's regex is evaluated only at
its keyword offsets, and each match must pass the rule's checksum validation. The scan requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from starmart.llm.documents import select_id_and_text
from starmart.llm.secret_rules import STANDARD_RULES, Rule

_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = STANDARD_RULES, whole_match: bool = False
) -> DataFrame:
    """Return one row per document with ``doc_id`` and ``secrets``, an array of (``kind``, ``start``, ``end``) spans.

    Offsets are zero-based code point indices, and ``end`` is exclusive. Spans are sorted by start, then by
    rule. Matches of the same kind are leftmost and never overlap, even with a match that failed validation;
    different kinds may overlap. Null or empty text has no secrets, duplicate rows produce duplicate
    results, and other columns are ignored.

    By default a span covers only the secret. With ``whole_match`` it covers the full regex match, including
    context such as ``token = ``.
    """
    return select_id_and_text(docs).select(
        "doc_id", _secret_spans(rules, whole_match).alias("secrets")
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = STANDARD_RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret with ``mask``, merging overlapping secrets into one span. Null text stays null."""

    @arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(rules)
        for texts in batches:
            yield pa.array(
                [text and scanner.redacted(text, mask) for text in texts.to_pylist()],
                pa.string(),
            )

    return docs.withColumn("text", redact("text"))


def _secret_spans(rules: Sequence[Rule], whole_match: bool) -> Column:
    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(rules)
        for texts in batches:
            yield pa.array(
                [scanner.spans(text.as_py() or "", whole_match) for text in texts],
                _SPANS,
            )

    return scan("text")


class _Scanner:
    """Secret scanner with one Aho-Corasick automaton per distinct rule ``view`` (byte translation table)."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = rules
        self.automata = defaultdict(ahocorasick.Automaton)
        for rule_idx, rule in enumerate(rules):
            automaton = self.automata[rule.view]
            for keyword in rule.keywords:
                automaton.add_word(
                    keyword,
                    [*automaton.get(keyword, []), (rule_idx, len(keyword) - rule.lead)],
                )
        for automaton in self.automata.values():
            automaton.make_automaton()

    def spans(self, text: str, whole_match: bool = False) -> list[tuple[str, int, int]]:
        # Encode one byte per code point to preserve offsets. The leading space lets keywords that include
        # the preceding character match at the start of the text.
        ascii_bytes = b" " + text.encode("ascii", "replace")
        candidates = sorted(
            (end_idx - length, rule_idx)
            for view, automaton in self.automata.items()
            for end_idx, entries in automaton.iter(ascii_bytes.translate(view).decode())
            for rule_idx, length in entries
        )
        spans = []
        resume_at = defaultdict(int)
        group = 0 if whole_match else 1
        for start, rule_idx in candidates:
            rule = self.rules[rule_idx]
            if start >= resume_at[rule_idx] and (
                match := rule.pattern.match(text, start)
            ):
                resume_at[rule_idx] = match.end()
                if rule.is_valid(match[1]):
                    spans.append((match.start(group), rule_idx, match.end(group)))
        return [
            (self.rules[rule_idx].kind, start, end)
            for start, rule_idx, end in sorted(spans)
        ]

    def redacted(self, text: str, mask: str) -> str:
        parts, cursor = [], 0
        for _, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])
