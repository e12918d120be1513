"""Merge a change feed of full-row revisions into a target table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlab.operators.lookup import lookup_join
from courtlab.operators.ranking import latest_per_key


def merge_revisions(
    target_df: DataFrame,
    revisions_df: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
    voided: str,
) -> DataFrame:
    """Upsert the latest revision of each key, or delete the key if that revision is voided.

    All target rows with a revised key are replaced. Other rows are unchanged, including
    duplicates. The merge is idempotent and independent of arrival order within the feed.
    """
    unchanged_df = lookup_join(
        target_df, revisions_df.select(*key).distinct(), key, "left_anti"
    )
    upserts_df = latest_per_key(revisions_df, key, version).filter(~F.col(voided))
    return upserts_df.select(target_df.columns).unionByName(unchanged_df)
