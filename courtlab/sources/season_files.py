"""Parse season CSV files, stored as one row per line, into typed shot records.

Storing lines rather than whole files lets one job parse any number of files, each with its own
header, and lets a very large file be split across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlab.functions.csv import csv_fields, parse_field, strip_byte_order_mark
from courtlab.operators.lookup import lookup_join
from courtlab.operators.sizing import repartition_if_small
from courtlab.sources.schemas import ATTEMPT_SCHEMA, SEASON_LINES_SCHEMA, SHOTS_SCHEMA
from courtlab.sources.store import Commit

# Rejection reasons, in order of precedence.
NO_HEADER = "no_header"
BAD_FIELDS = "bad_fields"
BAD_NUMBER = "bad_number"

LOADED_SHOTS_SCHEMA = {**SHOTS_SCHEMA, "file_name": "string", "line_no": "bigint"}
QUARANTINE_SCHEMA = {**SEASON_LINES_SCHEMA, "reason": "string"}

_NUMERIC_COLUMNS = [
    name for name, data_type in ATTEMPT_SCHEMA.items() if data_type != "string"
]


def season_from_file_name() -> Column:
    """Extract the season from the first four consecutive digits of ``file_name``, or null."""
    return F.regexp_substr("file_name", F.lit("[0-9]{4}")).cast("int")


def normalize_header() -> Column:
    """Lowercase ``line_text`` and strip its byte-order mark for header comparison."""
    return F.lower(strip_byte_order_mark(F.col("line_text")))


def is_data_line() -> Column:
    """Return a predicate that excludes each file's header (line 1) and empty lines."""
    return (F.col("line_no") != 1) & (F.col("line_text") != "")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return the normalized ``header`` and column ``names`` for each file that has a line 1.

    ``names`` is empty if the header has malformed quoting.
    """
    return (
        lines.filter(F.col("line_no") == 1)
        .select("file_name", normalize_header().alias("header"))
        .withColumn("names", F.coalesce(csv_fields(F.col("header")), F.array()))
    )


def check_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Parse and validate data lines, adding ``season``, typed values and any rejection ``reason``.

    ``headers`` is the output of ``extract_file_headers``. By default it is derived from ``lines``.
    """
    if headers is None:
        headers = extract_file_headers(lines)
    column_positions = headers.withColumn("season", season_from_file_name()).selectExpr(
        "file_name",
        "season",
        "size(names) AS n_columns",
        *(
            f"int(array_position(names, '{name}')) - 1 AS {name}_at"
            for name in ATTEMPT_SCHEMA
        ),
    )
    raw_fields = (
        lookup_join(
            repartition_if_small(lines, "line_id").filter(is_data_line()),
            column_positions,
            ["file_name"],
        )
        .withColumn("fields", csv_fields(F.col("line_text")))
        .selectExpr(
            "*",
            "array_size(fields) <=> n_columns AS well_formed",
            *(f"get(fields, {name}_at) AS {name}_text" for name in ATTEMPT_SCHEMA),
        )
    )
    typed_columns = {
        name: parse_field(F.col(f"{name}_text"), data_type)
        for name, data_type in ATTEMPT_SCHEMA.items()
    }
    bad_number_condition = " OR ".join(
        f"{name}_text <> '' AND {name} IS NULL" for name in _NUMERIC_COLUMNS
    )
    reason = F.expr(f"""CASE WHEN n_columns IS NULL THEN '{NO_HEADER}'
                 WHEN NOT well_formed THEN '{BAD_FIELDS}'
                 WHEN {bad_number_condition} THEN '{BAD_NUMBER}' END""")
    # Use explode to block predicate pushdown. Catalyst would push a filter on a plain column to the
    # scan and re-split each line for every field it uses. Filters on generator output stay in place.
    return raw_fields.withColumns(typed_columns).select(
        *SEASON_LINES_SCHEMA,
        "season",
        *ATTEMPT_SCHEMA,
        F.explode(F.array(reason)).alias("reason"),
    )


def get_valid_lines(checked_lines: DataFrame) -> DataFrame:
    """Return the valid lines from ``check_lines``, with their source file and line number."""
    return checked_lines.filter(F.isnull("reason")).drop("line_text", "reason")


def get_rejected_lines(checked_lines: DataFrame) -> DataFrame:
    """Return the raw lines rejected by ``check_lines``, with their rejection reason."""
    return checked_lines.filter(F.isnotnull("reason")).select(*QUARANTINE_SCHEMA)


def write_checked_lines(
    commit: Commit, checked_lines: DataFrame, **extra_routes: Column
) -> None:
    """Write valid lines to ``shots`` and rejected lines to ``quarantine`` in a single pass.

    ``extra_routes`` maps table names to conditions; matching lines go to that table instead. The
    source files have no shot ID, so ``line_id`` is used as a surrogate key. All tables share one
    schema, with the quarantine-only columns set to null for valid lines.
    """
    is_valid = F.isnull("reason")
    rows = checked_lines.withColumns(
        {
            "shot_id": F.when(is_valid, F.col("line_id")),
            "line_id": F.when(~is_valid, F.col("line_id")),
            "line_text": F.when(~is_valid, F.col("line_text")),
        }
    )
    commit.route(rows, {**extra_routes, "quarantine": ~is_valid}, otherwise="shots")
