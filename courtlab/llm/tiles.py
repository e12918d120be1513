"""Split skewed similarity-search buckets into tiles of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlab.operators.lookup import lookup_join
from courtlab.workspace import materialize

TILE_KEY_COLUMNS = ["bucket", "tile"]


def assign_tiles(
    index_df: DataFrame,
    probe_df: DataFrame,
    bucket_sizes: DataFrame,
    tile_shape: tuple[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Add ``tile`` to both sides so each index/probe pair in a bucket shares exactly one tile.

    Both sides need ``bucket`` and ``node`` columns. ``bucket_sizes`` gives the number of index rows
    (``n_residents``) and probe rows (``n_visitors``) per bucket; estimates are enough, as they only
    affect load balancing. A bucket larger than ``tile_shape`` is split into a grid, with each index
    row replicated across a grid row and each probe row across a grid column.
    """
    n_rows, n_columns = (
        F.greatest(F.ceil(F.col(size_column) / max_size), F.lit(1)).cast("int")
        for size_column, max_size in zip(
            ("n_residents", "n_visitors"), tile_shape, strict=True
        )
    )
    skewed = bucket_sizes.filter((n_rows > 1) | (n_columns > 1))
    grids = materialize(
        skewed.select("bucket", n_rows.alias("high"), n_columns.alias("wide"))
    )

    height, width = (
        F.coalesce(name, F.lit(1)).cast("long") for name in ("high", "wide")
    )
    salt = F.xxhash64("node", "bucket")
    replica_index = F.col("along")

    def replicate(df, n_replicas, tile):
        replicated = lookup_join(df, grids, ["bucket"])
        replicated = replicated.withColumn(
            "along", F.explode(F.sequence(F.lit(0), n_replicas - 1))
        )
        return replicated.select(*df.columns, tile.alias("tile"))

    return (
        replicate(index_df, width, F.pmod(salt, height) * width + replica_index),
        replicate(probe_df, height, replica_index * width + F.pmod(salt, width)),
    )
