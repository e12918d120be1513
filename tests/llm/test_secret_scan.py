"""Test trigram-indexed secret scanning against full scans. All credentials are dummy values."""

import random
import re

import pytest

from courtlab.llm.secret_scan import RULES, scan_secrets
from courtlab.llm.trigrams import MATCH_ALL, IndexSegment, build_trigram_query
from tests.llm.corpus import generate_text, make_documents_df

HEX = "0123456789abcdef"
EXAMPLES = {
    "assign": 'Api_KEY\' = "made-up-value-1"',
    "access": "AKIA" + "X" * 14,
    "hex": HEX,
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nmade-up\n-----END TEST PRIVATE KEY-----",
    "github_token": "ghp_" + "X" * 36,
    "slack_token": "xoxb-" + "X" * 10,
    "stripe_key": "sk_live_" + "X" * 16,
    "google_key": "AIza" + "X" * 35,
    "web_token": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    "bearer": "Authorization: Bearer " + "X" * 16,
    "url_password": "db://user:madeup@example.org",
}


@pytest.mark.parametrize(
    "pattern",
    [
        "abc",
        "(?i)ABc|bca",
        "a(bc)+a",
        "ab?ca",
        "(abc|b)cc",
        "a[bc]{2}é",
        "a[^b]ca",
        "(abc)*b",
    ]
    + [
        r"\bab(?=c)c.cab",
        r"(ab)\1c",
        "a(bca){0,2}c",
        "(?!abc)bcé",
        "[a-c]{4,}",
        "(|aab)ccb",
    ],
)
def test_candidates_include_all_matching_texts(pattern):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aabbccAé ", k=rng.randrange(14))) for _ in range(3000)
    ]
    query = build_trigram_query(pattern)
    candidates = set(IndexSegment(texts, query.trigrams()).candidates(query))
    assert candidates >= {
        n for n, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }


def test_postings_are_intersected_and_do_not_span_texts():
    query = build_trigram_query("abcd.*xyz")
    segment = IndexSegment(["abcd", "xyz ABCD", "xyz ab", "cd", ""], query.trigrams())
    assert segment.candidates(query).tolist() == [1]


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_indexed_scan_matches_full_regex_scan(spark):
    rng = random.Random(1)
    fragments = [
        *EXAMPLES.values(),
        "token=",
        "secret: short",
        HEX[1:],
        "toKen=",
        "🏀",
        " ",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(300)]
    texts += [*EXAMPLES.values(), None, f"{generate_text(0, 200_000)} {HEX}"]
    rows = [*enumerate(texts), (None, HEX), (None, HEX)]

    result = scan_secrets(make_documents_df(spark, rows, "secrets", "other")).collect()

    assert len(result) == len(rows)
    assert {secret.kind for row in result for secret in row.secrets} == set(EXAMPLES)
    for row in result:
        expected = [
            (rule.kind, *match.span())
            for rule in RULES
            for match in re.finditer(rule.pattern, row.text or "", re.ASCII)
            if len(match[rule.group]) >= rule.min_length
        ]
        assert row.secrets == sorted(expected, key=lambda span: span[1])
        assert (row.redacted == row.text) == (not expected) and row.other == "other"


def test_overlapping_secrets_are_redacted_once(spark):
    (row,) = scan_secrets(
        make_documents_df(spark, [(1, f'🏀 token="{HEX}xy" and {HEX}')])
    ).collect()
    assert row.secrets == [("assign", 2, 27), ("hex", 9, 25), ("hex", 33, 49)]
    assert row.redacted == '🏀 token="[REDACTED]" and [REDACTED]'
