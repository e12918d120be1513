"""Test line filters on hand-computed cases, and document metrics against a Python reference."""

import random
import re
from collections import Counter

from courtlab.llm.quality import apply_quality_rules
from tests.helpers import assert_rows, physical_plan
from tests.llm.corpus import generate_text, make_documents_df

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b\n", "🏀#\r\n", "\xa0\t", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(150)]
    texts += [
        None,
        "",
        "\n \n \n",
        "w " * 8,
        "w " * 9,
        generate_text(1, 60_000) + "\n" + generate_text(1, 30),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, generate_text(2, 20))]

    result = apply_quality_rules(
        make_documents_df(spark, rows, "words", "doc", "n_words")
    )

    expected = [
        (doc_id, "words", "doc", *reference_metrics(text or ""))
        for doc_id, text in rows
    ]
    assert_rows(result.select("doc_id", "words", "doc", *METRIC_COLUMNS), expected)


def test_removes_low_quality_lines_and_rejects_heavily_filtered_documents(spark):
    bad_lines_by_rule = {
        "navigation": ["Home | Shop | Contact.", " Read more..."],
        "boilerplate": ["© Nobody. All Rights Reserved."],
        "punctuation": ["a heading", "buy$$$ now### cheap***."],
    }
    bad_text = "\n".join(line for lines in bad_lines_by_rule.values() for line in lines)
    clean_text = generate_text(3, 40) + '\n\nShe asked: "Is a | b true?"\r'
    texts = [
        clean_text,
        f"{bad_text}\n{clean_text}",
        f"{bad_text}\n" * 4 + clean_text,
        f"{generate_text(4, 19)}\nHome",
    ]

    result = apply_quality_rules(make_documents_df(spark, enumerate(texts)))

    assert_rows(
        result.select(
            "doc_id",
            *(f"n_{rule}_lines" for rule in bad_lines_by_rule),
            "clean_text",
            "kept",
        ),
        [
            (0, 0, 0, 0, clean_text, True),
            (1, 2, 1, 2, clean_text, True),
            (2, 8, 4, 8, clean_text, False),
            (3, 1, 0, 0, generate_text(4, 19), False),
        ],
    )


def test_filter_plan_splits_once_without_shuffle_or_python_udfs(spark):
    docs_df = spark.range(2).selectExpr("string(id) AS text")
    plan = physical_plan(apply_quality_rules(docs_df).where("kept"))
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
    assert plan.count("split(") == 1
