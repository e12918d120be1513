"""Parse manually entered roster CSVs, stored as one row per file, into All-Star selections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlab.functions.csv import csv_fields, split_csv_records, parse_field
from courtlab.sources.schemas import ALL_STARS_SCHEMA


def parse_roster_records(roster_files: DataFrame) -> DataFrame:
    """Return ``file_id``, ``player`` and ``selection_year`` for each non-header record.

    Fields are mapped by position and player names are preserved verbatim. Empty fields and
    unparseable years become null. Records with malformed quoting are dropped.
    """
    typed_columns = [
        parse_field(F.get("fields", position), data_type).alias(name)
        for position, (name, data_type) in enumerate(ALL_STARS_SCHEMA.items())
    ]
    records = F.posexplode(split_csv_records(F.col("csv_text"))).alias(
        "number", "record"
    )
    return (
        roster_files.select("file_id", records)
        .filter(F.col("number") > 0)
        .withColumn("fields", csv_fields(F.col("record")))
        .filter(F.isnotnull("fields"))
        .select("file_id", *typed_columns)
    )
