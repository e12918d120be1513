"""Schema drift reports comparing columns and types across season files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlab.functions.arrays import array_literal
from courtlab.functions.csv import TYPE_WIDENING_ORDER, csv_fields, narrowest_type
from courtlab.operators.lookup import lookup_join
from courtlab.operators.sizing import repartition_if_small
from courtlab.sources.season_files import (
    normalize_header,
    extract_file_headers,
    is_data_line,
)
from courtlab.workspace import materialize


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Compare each file's header with the reference header, taken from the first file by name."""
    headers = materialize(extract_file_headers(lines))
    first_header = headers.orderBy("file_name").first()
    expected_names = array_literal(first_header.names if first_header else [], "string")
    line_counts = lines.filter(is_data_line()).groupBy("file_name").count()

    names = F.col("names")
    moved_columns = F.filter(
        F.array_intersect(names, expected_names),
        lambda name: F.array_position(names, name)
        != F.array_position(expected_names, name),
    )
    return headers.join(line_counts, "file_name", "left").select(
        "file_name",
        F.coalesce("count", F.lit(0)).alias("n_lines"),
        F.size(names).alias("n_columns"),
        F.sort_array(F.array_except(expected_names, names)).alias("missing_columns"),
        F.sort_array(F.array_except(names, expected_names)).alias("extra_columns"),
        F.sort_array(moved_columns).alias("moved_columns"),
        (names == expected_names).alias("safe_by_position"),
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each column's narrowest type per file, along with its most common type across files.

    Types for all files are inferred in a single pass over every well-formed line.
    """
    headers = materialize(extract_file_headers(lines))
    layouts = headers.select("file_name", "header", F.size("names").alias("n_columns"))
    data_lines = lookup_join(
        repartition_if_small(lines, "line_id").filter(is_data_line()),
        layouts,
        ["file_name"],
        "inner",
    )
    valid_fields = F.when(F.array_size("fields") == F.col("n_columns"), F.col("fields"))
    type_ranks = (
        data_lines.filter(normalize_header() != F.col("header"))
        .withColumn("fields", csv_fields(F.col("line_text")))
        .select("file_name", F.posexplode(valid_fields).alias("position", "field"))
        .groupBy("file_name", "position")
        .agg(F.max(narrowest_type(F.col("field"))).alias("width"))
    )
    inferred_type = F.coalesce(
        F.get(F.lit(list(TYPE_WIDENING_ORDER)), "width"), F.lit("string")
    )
    column_types = materialize(
        headers.select(
            "file_name", F.posexplode("names").alias("position", "column_name")
        )
        .join(type_ranks, ["file_name", "position"], "left")
        .select(
            "file_name",
            (F.col("position") + 1).alias("column_position"),
            "column_name",
            inferred_type.alias("inferred_type"),
        )
    )
    most_common_types = column_types.groupBy("column_name").agg(
        F.mode("inferred_type", deterministic=True).alias("usual_type")
    )
    return lookup_join(column_types, most_common_types, ["column_name"]).select(
        *column_types.columns, "usual_type"
    )
