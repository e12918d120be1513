"""Helpers for converting Python lists and mappings to column expressions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence[str] | Sequence[float], element_type: str) -> Column:
    """Build a typed array literal, which may be empty.

    ``F.lit`` calls the JVM once per element. This passes all values in one call, and Catalyst
    constant-folds the expression to the same literal.
    """
    values_json = F.lit(json.dumps(list(values)))
    return F.from_json(values_json, f"array<{element_type}>", {"mode": "FAILFAST"})


def explode_named_values(
    values: Mapping[str, Column], name_column: str, value_column: str
) -> Column:
    """Unpivot ``values`` into one row per entry, with a name column and a value column."""
    entries = [
        F.struct(F.lit(name).alias("name"), values[name].alias("value"))
        for name in values
    ]
    return F.inline(F.array(*entries)).alias(name_column, value_column)
