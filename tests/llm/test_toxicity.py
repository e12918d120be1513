"""Test maximal segment search against a reference, and held-out accuracy on synthetic insults."""

from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtlab.frames import create_small_dataframe
from courtlab.llm.segments import ExtremeValues, Segment, find_maximal_segments
from courtlab.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import generate_text, make_documents_df


def reference_segments(prefix_sums, start, stop):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides."""
    spans = list(combinations(range(start, stop + 1), 2))
    best = max(
        spans,
        key=lambda s: (prefix_sums[s[1]] - prefix_sums[s[0]], s[0] - s[1]),
        default=None,
    )
    if best is None or prefix_sums[best[1]] <= prefix_sums[best[0]]:
        return []
    return [
        *reference_segments(prefix_sums, start, best[0]),
        best,
        *reference_segments(prefix_sums, best[1], stop),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-5, 4), max_size=30))
def test_scan_finds_all_maximal_segments(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_segments = [
        Segment(n, n + 1, *prefix_sums[n : n + 2])
        for n, score in enumerate(scores)
        if score > 0
    ]
    actual = [segment[:2] for segment in find_maximal_segments(positive_segments)]
    assert actual == reference_segments(prefix_sums, 0, len(scores))


def test_p_value_increases_with_text_length_and_decreases_with_repeated_score():
    distribution = ExtremeValues.fit(n_items=10**6, n_peaks=99, excess=49, floor=2)
    assert distribution.decay == 2
    assert distribution.p_value([2], 100) == pytest.approx(0.01, rel=0.01)
    assert (
        distribution.p_value([5, 5], 100)
        < distribution.p_value([5], 100)
        < distribution.p_value([5], 10_000)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_text(n, 150, insults=4 * (n % 4 == 0))) for n in range(400)]
    rows += [(400 + 4 * n, rows[0][1]) for n in range(40)] + [
        (1, None),
        (None, "zlurp"),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(600)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
    ]
    docs_df = make_documents_df(spark, rows, "toxic")
    return fit_toxicity(
        docs_df, create_small_dataframe(spark, labels, "doc_id long, toxic int")
    )


def test_classifies_held_out_texts_accurately(spark, model):
    rows = [
        (n, generate_text(n, 50 + n % 300, insults=3 * (n % 2)))
        for n in range(1000, 1200)
    ]
    result = score_toxicity(make_documents_df(spark, rows), model).collect()
    assert sum(row.predicted == row.doc_id % 2 for row in result) >= 196
    assert all(
        row.predicted == (row.score >= 0.5) == bool(row.passages) for row in result
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    first_passage = "Grobnik, you ZLURP zlurp!"
    second_passage = "vexnarous grobnik zlurp"
    long_text = f" 🏀 {generate_text(1, 5000)} {first_passage} {generate_text(2, 200_000)} {second_passage}"
    rows = [(1, long_text), (2, None), (3, ""), (None, "..."), (None, "...")]

    result = score_toxicity(
        make_documents_df(spark, rows, "score", "other"), model
    ).collect()

    assert len(result) == len(rows)
    for row in result:
        passages = [row.text[passage.start : passage.end] for passage in row.passages]
        assert passages == ([first_passage, second_passage] if row.doc_id == 1 else [])
        assert 0 <= row.score <= 1 and row.other == "other"
