"""Join a very large, skewed table to a smaller lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlab.operators.sieve import split_by_bloom_filter
from courtlab.operators.sizing import (
    broadcast_threshold,
    estimate_size_bytes,
    measure_size_bytes,
)
from courtlab.workspace import materialize

MAX_BROADCAST_BYTES = 128 * 2**20
# Estimates use compressed file sizes, so skip measuring only when far below the broadcast limit.
_SMALL_TABLE_BYTES = 2**20
# Use a shuffle hash join up to this many bytes per partition, to avoid sorting the large side.
_MAX_HASHED_BYTES = 32 * 2**20

# A key is hot if it accounts for at least 1/N of the rows, so there are at most N hot keys.
_HOT_KEY_INVERSE_SUPPORT = 1000
_MIN_HOT_KEY_ROWS = 50
_SALT_COLUMN = "_salt"


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    costly: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table``, avoiding task skew from hot keys in ``rows``.

    ``table`` must have only a few rows per key. It is broadcast if it fits within
    ``MAX_BROADCAST_BYTES``. Otherwise, or if the session disables broadcasts, a shuffle join with
    salted hot keys is used. Detecting hot keys takes an extra scan of ``rows``, so set ``costly``
    to materialize them first if they are expensive to recompute. For streams, join each
    micro-batch inside ``foreachBatch``.

    An anti join to a table too large to broadcast shuffles only the rows that pass a Bloom filter
    on its keys. The remaining rows cannot match and skip the shuffle.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = list(on)
    if any(rows.schema[key].dataType != table.schema[key].dataType for key in keys):
        raise TypeError(
            f"the keys {keys} must have the same types on both sides of a lookup"
        )
    threshold = broadcast_threshold(table.sparkSession)
    if threshold >= 0:
        if estimate_size_bytes(table) <= min(threshold, _SMALL_TABLE_BYTES):
            return rows.join(F.broadcast(table), keys, how)
        table = materialize(table)
        size_bytes = measure_size_bytes(table)
        if size_bytes <= MAX_BROADCAST_BYTES:
            return rows.join(F.broadcast(table), keys, how)
        if size_bytes <= _MAX_HASHED_BYTES * _get_shuffle_partitions(rows):
            table = table.hint("shuffle_hash")
    if costly:
        rows = materialize(rows)
    if how == "left_anti" and threshold >= 0:
        candidates_df, unmatched_df = split_by_bloom_filter(rows, table, keys)
        return salted_join(candidates_df, table, keys, how).unionByName(unmatched_df)
    return salted_join(rows, table, keys, how)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_keys(rows: DataFrame, key_expr: Column) -> list:
    """Find the hot values of ``key_expr`` in one pass, using a fixed-size frequency sketch."""
    sketch = F.call_function(
        "approx_top_k",
        key_expr,
        F.lit(_HOT_KEY_INVERSE_SUPPORT),
        F.lit(10 * _HOT_KEY_INVERSE_SUPPORT),
    )
    n_rows, frequent_items = rows.agg(F.count("*"), sketch).first()
    min_count = max(_MIN_HOT_KEY_ROWS, n_rows / _HOT_KEY_INVERSE_SUPPORT)
    return [item for item, count in frequent_items if count >= min_count]


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join with hot keys, including null, salted across all shuffle partitions.

    Lookup rows for hot keys are replicated to every partition. A hot row's salt is derived from its
    input partition ID. Unlike a random salt, this is stable across task retries, and unlike a row
    hash, it also distributes exact duplicates. The salt is used directly as the partition ID,
    because hashed salts would collide and overload some tasks.
    """
    n_partitions = _get_shuffle_partitions(rows)
    key_hash = F.xxhash64(*keys)
    is_hot = key_hash.isin(_find_hot_keys(rows, key_hash))
    base_salt = F.pmod(key_hash, n_partitions).cast("int")
    row_salt = F.when(
        is_hot, (base_salt + F.spark_partition_id()) % n_partitions
    ).otherwise(base_salt)
    lookup_salts = F.when(
        is_hot, F.sequence(F.lit(0), F.lit(n_partitions - 1))
    ).otherwise(F.array(base_salt))

    salted_df, replicated_df = rows.withColumn(
        _SALT_COLUMN, row_salt
    ), table.withColumn(_SALT_COLUMN, F.explode(lookup_salts))
    # Catalyst would push a semi or anti join below the repartition, shuffling the rows twice.
    # Those joins hash-partition on the salt and join keys instead.
    if how not in ("left_semi", "left_anti"):
        salted_df, replicated_df = (
            df.repartitionById(n_partitions, _SALT_COLUMN)
            for df in (salted_df, replicated_df)
        )
    return salted_df.join(replicated_df, [_SALT_COLUMN, *keys], how).drop(_SALT_COLUMN)
