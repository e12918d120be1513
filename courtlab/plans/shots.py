"""Shared job steps: labelling shots, flagging All-Stars and aggregating counts for the models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlab.functions.shots import shot_outcome, shot_value
from courtlab.functions.splits import (
    SEED,
    TRAIN_PERCENT,
    in_training,
    random_train_flag,
)
from courtlab.operators.encoding import Encoding
from courtlab.operators.least_squares import Penalty
from courtlab.operators.membership import flag_members
from courtlab.operators.tally import count_where, tally
from courtlab.sources.tables import read_table
from courtlab.workspace import materialize

# The study's model features, in vector order, and the L2 penalty of all its models.
FEATURES = ("action_type", "zone_name", "zone_range")
RIDGE = Penalty(reg_param=0.1)

OUTCOME = "shot_outcome"
POINTS = "shot_value"
COHORT = "is_all_star"
IN_TRAINING = "in_training"


def with_labels(shots: DataFrame) -> DataFrame:
    """Add ``shot_outcome`` and ``shot_value``."""
    return shots.withColumns({OUTCOME: shot_outcome(), POINTS: shot_value()})


def with_cohort(df: DataFrame, roster: DataFrame, costly: bool = False) -> DataFrame:
    """Add ``is_all_star``. One selection in any year makes a player an All-Star in all seasons."""
    members = roster.withColumnRenamed("player", "player_name")
    return flag_members(df, members, ["player_name"], COHORT, costly)


def read_labelled_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shots table and add the outcome and points columns."""
    return with_labels(read_table(spark, data_dir, "shots"))


def read_cohort_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shots table and add the outcome, points and cohort columns."""
    return with_cohort(
        read_labelled_shots(spark, data_dir), read_table(spark, data_dir, "all_stars")
    )


def has_features(features: Sequence[str] = FEATURES) -> Column:
    """Return a predicate that is true when all model ``features`` are non-null."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in features))


def training_flag() -> Column:
    """Return the ``in_training`` flag for the 80/20 train/test split shared by all models."""
    return in_training("shot_id").alias(IN_TRAINING)


def split_sizes() -> list[Column]:
    """Return the ``n_train`` and ``n_test`` aggregates for counts grouped by ``training_flag``."""
    is_train = F.col(IN_TRAINING)
    return [
        count_where(is_train).alias("n_train"),
        count_where(~is_train).alias("n_test"),
    ]


@dataclass(frozen=True)
class ShotCounts:
    """Shot counts grouped by non-null features and extra columns, with the feature encoding."""

    rows: DataFrame
    encoding: Encoding

    @property
    def train(self) -> DataFrame:
        """The training split. Requires counts grouped by ``training_flag``."""
        return self.rows.filter(F.col(IN_TRAINING))

    @property
    def test(self) -> DataFrame:
        """The test split. Requires counts grouped by ``training_flag``."""
        return self.rows.filter(~F.col(IN_TRAINING))


def aggregate_shot_counts(
    shots: DataFrame, *columns: str | Column, features: Sequence[str] = FEATURES
) -> ShotCounts:
    """Aggregate shots in one scan, so encoding, fitting and evaluation only need the counts.

    The encoding is fitted on both splits and both cohorts, so all models share feature indices.
    """
    counts = materialize(
        tally(shots.filter(has_features(features)), *features, *columns)
    )
    return ShotCounts(counts, Encoding.fit(counts, features))


def fit_encoding(shots: DataFrame, encoding_cls: type[Encoding] = Encoding) -> Encoding:
    """Fit the encoding as ``aggregate_shot_counts`` does, for jobs that don't need the counts."""
    return encoding_cls.fit(tally(shots.filter(has_features()), *FEATURES), FEATURES)


@dataclass(frozen=True)
class Design:
    """Model features, penalty and train/test split settings. Defaults match the study.

    ``features`` are string columns of the shots. If ``split_by_id`` is false, each row is sampled
    into the training set independently, as in ``cohort_random_split``.
    """

    features: Sequence[str] = FEATURES
    penalty: Penalty = RIDGE
    seed: int = SEED
    train_percent: int = TRAIN_PERCENT
    split_by_id: bool = True

    def shots(
        self, spark: SparkSession, data_dir: str, cohorts: bool = False
    ) -> DataFrame:
        """Read labelled shots with non-null features, a training flag and optionally the cohort."""
        if self.split_by_id:
            is_train = in_training("shot_id", self.train_percent, self.seed)
        else:
            is_train = random_train_flag(self.train_percent, self.seed)
        flagged_shots = read_labelled_shots(spark, data_dir).withColumn(
            IN_TRAINING, is_train
        )
        valid_shots = flagged_shots.filter(has_features(self.features))
        return (
            with_cohort(valid_shots, read_table(spark, data_dir, "all_stars"))
            if cohorts
            else valid_shots
        )

    def tally(self, shots: DataFrame, *columns: str | Column) -> ShotCounts:
        """Count the output of ``shots()`` by features, training flag and ``columns``."""
        return aggregate_shot_counts(
            shots, IN_TRAINING, *columns, features=self.features
        )


DEFAULT_CONFIG = Design()
