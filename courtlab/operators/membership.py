"""Operators for matching rows against a manually entered membership list."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlab.operators.lookup import lookup_join


def flag_members(
    df: DataFrame,
    members_df: DataFrame,
    on: Sequence[str],
    flag_col: str,
    costly: bool = False,
) -> DataFrame:
    """Add ``flag_col``: 1 if the row matches ``members_df`` on the join keys ``on``, else 0.

    Keys must match exactly, and null keys never match. Duplicate members do not duplicate rows.
    Set ``costly`` if ``df`` is expensive, to compute it only once regardless of the member count.
    """
    lookup_df = (
        members_df.select(*on).dropna().distinct().withColumn(flag_col, F.lit(1))
    )
    joined_df = lookup_join(df, lookup_df, on, costly=costly)
    return joined_df.select(*df.columns, F.coalesce(flag_col, F.lit(0)).alias(flag_col))


def _match_keys(
    raw_name: Column, canonical_name: Column
) -> dict[str, tuple[Column, Column]]:
    """Return the (raw, canonical) join keys for each match rule, in order of precedence."""
    return {
        "case_or_space": (F.lower(F.trim(raw_name)), F.lower(F.trim(canonical_name))),
        "lost_accent": (
            raw_name,
            F.regexp_replace(canonical_name, r"[^\x00-\x7F]", "?"),
        ),
        "stray_letter": (F.left(raw_name, F.length(raw_name) - 1), canonical_name),
    }


def find_near_matches(
    raw_df: DataFrame, canonical_df: DataFrame, raw_col: str, canonical_col: str
) -> DataFrame:
    """Match misspelled names in ``raw_df[raw_col]`` to names in ``canonical_df[canonical_col]``.

    Both inputs must have one row per name. The result has the columns of both plus ``match_rule``,
    the first matching rule. Each rule derives a join key from the name, so a single equi-join finds
    exactly the matching pairs without a cross join.
    """
    rules = _match_keys(F.col(raw_col), F.col(canonical_col))
    raw_keys, canonical_keys = zip(*rules.values(), strict=True)

    def explode_join_keys(df: DataFrame, keys: tuple[Column, ...]) -> DataFrame:
        return df.select("*", F.posexplode(F.array(*keys)).alias("_rule", "_key"))

    return (
        explode_join_keys(raw_df, raw_keys)
        .join(explode_join_keys(canonical_df, canonical_keys), ["_rule", "_key"])
        .filter(F.col(raw_col) != F.col(canonical_col))
        .groupBy(*raw_df.columns, *canonical_df.columns)
        .agg(F.lit(list(rules))[F.min("_rule")].alias("match_rule"))
    )
