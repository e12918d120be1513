"""Test target sizes, repetition rates and copy counts in source mixing."""

from collections import Counter

import pytest

from courtlab.frames import create_small_dataframe
from courtlab.llm.mixing import assign_cyclic_weights, emit_copies, plan_mix
from tests.helpers import assert_rows, collect_sorted_rows

SCHEMA = "doc_id long, text string, source string"


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources_df = create_small_dataframe(
        spark, zip(["🏀", None, "b", "Ｗ", "", "b"]), "source string"
    )
    assert_rows(
        assign_cyclic_weights(sources_df),
        [("", 1), ("b", 2), ("Ｗ", 3), ("🏀", 1), (None, 2)],
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    rows = [(n, "a b\tc\nd", "hot") for n in range(2000)]
    rows += [(2000 + n, "w " * 10, "middle") for n in range(160)]
    rows += [(None, "x y", None)] * 2 + [(1, None, "mute"), (2, "", "mute")]
    docs_df = create_small_dataframe(spark, rows, SCHEMA).selectExpr(
        "*", "'x' AS copies", "7 AS origin"
    )
    weights = [("hot", 1), ("middle", 2), (None, 3), ("mute", 1), ("absent", 9)]
    weights = create_small_dataframe(spark, weights, "source string, weight int")

    plan_df = plan_mix(docs_df, weights)

    plan_rows = plan_df.collect()
    assert len(plan_rows) == len(rows) and {row.origin for row in plan_rows} == {7}
    targets = {row.source: row.target for row in plan_rows}
    assert targets == pytest.approx({None: 12, "middle": 4800, "hot": 4792, "mute": 0})
    sampled_sizes = Counter()
    for row in plan_rows:
        assert int(row.rate) <= row.copies <= min(int(row.rate) + 1, 3)
        sampled_sizes[row.source] += row.size * row.copies
    assert sampled_sizes == pytest.approx(targets, rel=0.06)
    expected_copies = [
        (row.doc_id, row.text, copy_index)
        for row in plan_rows
        for copy_index in range(row.copies)
    ]
    assert_rows(emit_copies(plan_df).select("doc_id", "text", "copy"), expected_copies)
    assert collect_sorted_rows(
        plan_mix(docs_df.repartition(3), weights)
    ) == collect_sorted_rows(plan_df)


def test_excludes_unweighted_source_and_counts_all_words_in_long_text(spark):
    docs_df = create_small_dataframe(
        spark, [(1, "w " * 300_000, "a"), (2, "w", "b")], SCHEMA
    )
    plan_df = plan_mix(
        docs_df,
        create_small_dataframe(spark, [("a", 0.5)], "source string, weight double"),
        10,
    )
    assert_rows(
        plan_df.select("doc_id", "size", "copies"), [(1, 300_000, 3), (2, 1, 0)]
    )
