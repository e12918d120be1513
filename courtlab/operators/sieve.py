"""Bloom filter that identifies rows with no match in a large table, without shuffling them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlab.workspace import materialize

# Each key sets one bit per word of its block. At 16 bits per key, the false positive rate is 0.1%.
_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]
_KEYS_PER_BLOCK = 32
# Cap the broadcast at 64 MiB. Beyond 33 million keys, the false positive rate gradually rises.
_MAX_BLOCKS = 2**20
_BLOCK_COLUMN = "_block"


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against ``lookup_df``.

    Broadcasts a Bloom filter of the lookup keys, at two bytes per key. Each returned DataFrame
    scans ``rows``. The key columns must have the same types on both sides.
    """
    n_blocks = min(lookup_df.count() // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
    key_hash = F.xxhash64(*keys)
    block_id = F.pmod(key_hash, n_blocks)
    masks = _bit_masks(F.xxhash64(key_hash))
    # Shuffle the raw keys, since partially aggregated blocks would be several times larger.
    bloom_filter_df = materialize(
        lookup_df.select(*keys)
        .repartition(block_id)
        .groupBy(block_id.alias(_BLOCK_COLUMN))
        .agg(*(F.bit_or(mask).alias(word) for word, mask in masks.items()))
    )
    might_contain = [
        block_id == F.col(_BLOCK_COLUMN),
        *(mask.bitwiseAND(F.col(word)) != 0 for word, mask in masks.items()),
    ]
    return (
        rows.join(F.broadcast(bloom_filter_df), might_contain, "left_semi"),
        rows.join(F.broadcast(bloom_filter_df), might_contain, "left_anti"),
    )


def _bit_masks(hash_value: Column) -> dict[str, Column]:
    """Return a single-bit mask per word, each derived from a separate six bits of the hash."""
    positions = {
        word: F.shiftright(hash_value, 6 * i).bitwiseAND(63)
        for i, word in enumerate(_WORD_COLUMNS)
    }
    one = F.lit(1).cast("long")
    return {
        word: F.call_function("shiftleft", one, pos.cast("int"))
        for word, pos in positions.items()
    }
