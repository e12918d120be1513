"""Tests for CSV parsing, raw file readers, the output store and the shared directory.

All names and malformed lines are synthetic test data.
"""

from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtlab import workspace
from courtlab.frames import create_small_dataframe
from courtlab.functions.csv import (
    TYPE_WIDENING_ORDER,
    csv_fields,
    narrowest_type,
    parse_field,
)
from courtlab.operators.encoding import LiteralEncoding
from courtlab.operators.models import LinearModel
from courtlab.sources.raw_files import read_roster_files, read_season_lines
from courtlab.sources.roster_files import parse_roster_records
from courtlab.sources.saved_models import load_model, save_model
from courtlab.sources.season_files import check_lines
from courtlab.sources.store import Store
from tests import made_up
from tests.helpers import assert_rows, make_df, collect_sorted_rows


def evaluate_expression(spark, expression, texts):
    """Evaluate a column expression on each string and return the results in input order."""
    df = create_small_dataframe(spark, enumerate(texts), "position int, text string")
    return [
        row[1]
        for row in sorted(df.select("position", expression(F.col("text"))).collect())
    ]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.text('a ,"\\é🏀 '), min_size=1), min_size=30))
def test_csv_fields_round_trip(spark, records):
    assert (
        evaluate_expression(spark, csv_fields, map(made_up.csv_line, records))
        == records
    )


def test_long_quoted_field_is_not_truncated(spark):
    record = ["1", 'say "hi", ' * 50_000, ""]
    assert evaluate_expression(spark, csv_fields, [made_up.csv_line(record)]) == [
        record
    ]


def test_malformed_quoting_returns_null(spark):
    malformed_lines = ['"', 'a,"b', 'a,"b"c', 'a"b', '"a""', ' "a"', '"a" ,b']
    assert evaluate_expression(spark, csv_fields, malformed_lines) == [None] * len(
        malformed_lines
    )


@pytest.mark.parametrize(
    ("data_type", "values"),
    [
        (
            "int",
            {
                "-7": -7,
                "+007": 7,
                "2147483647": 2**31 - 1,
                "2147483648": None,
                "1.0": None,
            },
        ),
        (
            "bigint",
            {"2147483648": 2**31, "9" * 19: None, " 1": None, "1\n": None, "٣": None},
        ),
        (
            "double",
            {"-.5": -0.5, "2.": 2.0, "1e-2": 0.01, "NaN": None, "1d": None, ".": None},
        ),
        ("string", {"": None, " ": " ", "null": "null"}),
    ],
)
def test_fields_parse_strictly(spark, data_type, values):
    parsed = evaluate_expression(
        spark, lambda text: parse_field(text, data_type), values
    )
    assert parsed == list(values.values())


def test_narrowest_type(spark):
    type_indices = evaluate_expression(
        spark, narrowest_type, ["-2147483648", "2147483648", "9" * 19, "1.", "-"]
    )
    assert [TYPE_WIDENING_ORDER[i] for i in type_indices] == [
        "int",
        "bigint",
        "double",
        "double",
        "string",
    ]
    assert evaluate_expression(spark, narrowest_type, [""]) == [None]


def test_each_file_is_parsed_with_its_own_header(spark):
    lines = made_up.season_lines(
        {
            "a_2020.csv": ["LOC_X,LOC_Y", "1,2", "", "LOC_X,LOC_Y", "1,2,3", '1,"2'],
            "b.csv": ['\ufeff"loc_y",extra,Loc_X,loc_x', "2,,1,ignored"],
            "c_2022.csv": [None, "1,2"],
        }
    )
    checked = check_lines(make_df(spark, "season_lines", lines))
    is_valid = F.isnull("reason")
    assert_rows(
        checked.filter(is_valid).select("season", "loc_x", "loc_y", "player_name"),
        [(2020, 1.0, 2.0, None), (None, 1.0, 2.0, None)],
    )
    assert_rows(
        checked.filter(~is_valid).select("line_no", "reason"),
        [(4, "bad_number"), (5, "bad_fields"), (6, "bad_fields"), (2, "no_header")],
    )


@pytest.mark.parametrize("ending", ["\r", "\n", "\r\n"])
def test_roster_file_parses_with_any_line_ending(spark, tmp_path, ending):
    records = [
        "Player,Year",
        "Al,2001",
        "",
        '"B?, Jr. ",tbd',
        "Al,2001,more",
        '"torn,2003',
    ]
    (tmp_path / "roster.csv").write_bytes((ending.join(records) + "\r\n").encode())
    assert_rows(
        parse_roster_records(read_roster_files(spark, str(tmp_path))).drop("file_id"),
        [("Al", 2001), ("Al", 2001), ("B?, Jr. ", None)],
    )


def test_line_numbers_are_consistent_across_file_splits(spark, tmp_path, configure):
    long_file = [f"{i},{'x' * (i % 9)}" if i % 7 else "" for i in range(1, 3000)]
    files = {"a.csv": long_file, "b.csv": ["h", "1"]}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    unsplit_rows = collect_sorted_rows(
        read_season_lines(
            spark, str(tmp_path), workspace.new_shared_path(spark, "copy")
        )
    )

    configure("spark.sql.files.maxPartitionBytes", "3000")
    split_df = read_season_lines(
        spark, str(tmp_path), workspace.new_shared_path(spark, "copy")
    )

    assert collect_sorted_rows(split_df) == unsplit_rows
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert_rows(split_df.drop("line_id"), expected)


def test_duplicate_season_file_names_are_rejected(spark, tmp_path):
    for subdir in ("east", "west"):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "2020.csv").write_text("GAME_ID\n1\n")
    with pytest.raises(ValueError, match="2 season files are named 2020.csv"):
        read_season_lines(
            spark, f"{tmp_path}/*/*.csv", workspace.new_shared_path(spark, "copy")
        )


def test_store_reads_only_published_commits(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.commit() as commit:
        commit.write("numbers", spark.range(2))
    with pytest.raises(RuntimeError), store.commit() as commit:
        commit.write("numbers", spark.range(50, 60))
        raise RuntimeError("made-up stop")
    with store.commit() as commit:
        commit.write("numbers", spark.range(2, 3))

    reopened = Store(spark, str(tmp_path))
    assert collect_sorted_rows(reopened.latest("numbers")) == [(2,)]
    assert collect_sorted_rows(reopened.appended("numbers")) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(reopened.latest("absent", "id bigint")) == []
    with pytest.raises(FileNotFoundError, match="absent"):
        reopened.latest("absent")
    with pytest.raises(ValueError, match="already published"), reopened.commit(1):
        pass


def test_empty_routed_table_replaces_previous_version(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for df in (spark.range(-1, 2), spark.range(5, 6)):
        with store.commit() as commit:
            commit.route(df, {"negative": F.col("id") < 0}, otherwise="rest")

    assert collect_sorted_rows(store.latest("negative", "id bigint")) == []
    assert collect_sorted_rows(store.appended("negative", "id bigint")) == [(-1,)]
    assert collect_sorted_rows(store.appended("rest")) == [(0,), (1,), (5,)]


def test_saved_model_round_trips_exactly(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no encoding"):
        load_model(store)

    encoding = LiteralEncoding({"zone": ["", 'say "hi"', "🏀"], "action": ["alone"]})
    model = LinearModel(encoding, -1 / 3, [0.1, 1e-300, 2.5], numeric=("feet",))
    with store.commit() as commit:
        save_model(commit, model)

    loaded = load_model(Store(spark, str(tmp_path)))
    assert loaded == model
    assert list(loaded.encoding.labels) == ["zone", "action"]


def test_shared_path_uses_configured_checkpoint_dir(spark):
    assert workspace.new_shared_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
