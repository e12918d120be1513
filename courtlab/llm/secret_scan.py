"""Credential detection and redaction, with a trigram index to prefilter texts for each regex."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from courtlab.llm.batches import add_columns, to_string_list
from courtlab.llm.trigrams import IndexSegment, build_trigram_query


@dataclass(frozen=True)
class Rule:
    """A secret detection rule.

    A match of ``pattern`` is a secret if its value, capture group ``group``, has at least
    ``min_length`` characters. Case folding and character classes are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to sensitive key names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# The published formats of common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("github_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bauthorization: *bearer +([\w.~+/=-]{16,})", group=1),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", group=1),
)
RULES = GENERIC_RULES + FORMAT_RULES

_OUTPUT_SCHEMA = (
    "secrets array<struct<kind: string, start: long, end: long>>, redacted string"
)


def scan_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Scan ``text`` for credentials and add the ``secrets`` and ``redacted`` columns.

    The index is co-partitioned with the documents, so no text is shuffled. Each task builds posting
    lists for a segment of its texts, evaluates each rule's trigram query, and runs the rule's regex
    on the candidates only. A rule with no required trigrams scans every text.

    Each rule's matches are leftmost and non-overlapping. Spans cover the whole match, in code
    points with an exclusive end, and are ordered by start, then rule. Only values are redacted, so
    key names stay readable. Overlapping or adjacent values are merged into one ``placeholder``.

    Null or empty texts have no secrets and are unchanged. Each row is scanned independently and in
    full, regardless of length or duplicates. Empty input gives empty output. Other columns are
    preserved, except that existing ``secrets`` and ``redacted`` columns are replaced.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    regexes = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    query_trigrams = set().union(*(query.trigrams() for query in queries))

    def scan_batch(column: pa.Array) -> tuple:
        texts = to_string_list(column)
        segment = IndexSegment(texts, query_trigrams)
        secrets = [[] for _ in texts]
        value_spans = [[] for _ in texts]
        for rule, query, regex in zip(rules, queries, regexes, strict=True):
            for candidate in segment.candidates(query).tolist():
                for match in regex.finditer(texts[candidate]):
                    start, end = match.span(rule.group)
                    if end - start >= rule.min_length:
                        secrets[candidate].append((rule.kind, *match.span()))
                        value_spans[candidate].append((start, end))
        for spans in secrets:
            spans.sort(key=lambda span: span[1])
        rows = zip(texts, value_spans, column.is_valid().to_pylist(), strict=True)
        return secrets, [
            _redact(text, spans, placeholder) if is_valid else None
            for text, spans, is_valid in rows
        ]

    return add_columns(docs, ["text"], _OUTPUT_SCHEMA, scan_batch)


def _redact(text: str, spans: list[tuple[int, int]], placeholder: str) -> str:
    unredacted_parts, cursor = [], 0
    for start, end in sorted(spans):
        if start > cursor or not unredacted_parts:
            unredacted_parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return placeholder.join([*unredacted_parts, text[cursor:]])
