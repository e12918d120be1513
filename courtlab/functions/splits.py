"""Column expressions for train/test splits and cross-validation folds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Study defaults: an 80/20 split with seed 42, and five folds for tuning.
SEED = 42
TRAIN_PERCENT = 80
N_FOLDS = 5


def hash_bucket(key_column: str, salt: str, n_buckets: int) -> Column:
    """Return the first 32 bits of the MD5 of ``salt:key``, modulo ``n_buckets``.

    The bucket is deterministic per key, regardless of partitioning, data subset or engine.
    """
    digest = f"md5(concat('{salt}:', string(`{key_column}`)))"
    return F.expr(f"int(bigint(conv(left({digest}, 8), 16, 10)) % {n_buckets})")


def in_training(
    key_column: str, percent: int = TRAIN_PERCENT, seed: int = SEED
) -> Column:
    """Flag about ``percent``% of keys for training. Rows with the same key get the same split."""
    return hash_bucket(key_column, str(seed), 100) < percent


def assign_fold(key_column: str, n_folds: int = N_FOLDS) -> Column:
    """Assign each key a zero-based fold, independently of ``in_training``."""
    return hash_bucket(key_column, "fold", n_folds)


def random_train_flag(percent: int = TRAIN_PERCENT, seed: int = SEED) -> Column:
    """Flag rows for training by seeded random sampling, for data without a key.

    The result depends on row order within each partition. Apply it directly to a file scan, where a
    retried task sees the same rows in the same order, and not after a shuffle.
    """
    return F.rand(seed) < percent / 100


def split_name(is_training: Column) -> Column:
    """Map a training flag to ``'train'`` or ``'test'``."""
    return F.when(is_training, "train").otherwise("test")
