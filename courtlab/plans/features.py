"""Jobs for feature encoding, train/test splitting and feature analysis of the shots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlab.functions.splits import assign_fold, random_train_flag, split_name
from courtlab.operators.association import indicator_correlations, outcome_association
from courtlab.operators.encoding import Encoding, TableEncoding, index_column
from courtlab.operators.tally import COUNT, unpivot_labels, count_where, tally
from courtlab.plans.shots import (
    COHORT,
    FEATURES,
    IN_TRAINING,
    OUTCOME,
    read_cohort_shots,
    fit_encoding,
    has_features,
    read_labelled_shots,
    aggregate_shot_counts,
    training_flag,
    with_cohort,
)
from courtlab.sources.saved_models import load_encoding, save_encoding
from courtlab.sources.store import Store, open_output_store
from courtlab.sources.tables import read_table

INDEX_COLUMNS = tuple(map(index_column, FEATURES))
CANDIDATE_FEATURES = ("action_type", "basic_zone", "zone_name", "zone_range")


def _fit_dictionary(spark: SparkSession, data_dir: str) -> TableEncoding:
    return fit_encoding(read_table(spark, data_dir, "shots"), TableEncoding)


def _load_or_fit_encoding(store: Store, data_dir: str, refit: bool) -> Encoding:
    if refit or not store.has("encoding"):
        with store.commit() as commit:
            save_encoding(commit, _fit_dictionary(store.spark, data_dir))
    return load_encoding(store)


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index-to-label lookup table for each feature column."""
    encoding = _fit_dictionary(spark, data_dir)
    is_baseline = encoding.is_baseline().alias("is_baseline")
    return encoding.table.select(
        "column_name",
        "label",
        "label_index",
        F.col(COUNT).alias("n_shots"),
        is_baseline,
    )


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature vector slot's name and the baseline its weight is relative to."""
    encoding = _fit_dictionary(spark, data_dir)
    baselines_df = encoding.table.filter(encoding.is_baseline())
    baselines_df = baselines_df.select(
        "column_name", F.col("label").alias("baseline_label")
    )
    features_df = encoding.features(spark).join(
        F.broadcast(baselines_df), "column_name"
    )
    return features_df.select(
        "slot", "column_name", "label", "feature", "baseline_label"
    )


def feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the encoding, and return sparse one-hot vectors for shots with all features."""
    shots_df = read_table(spark, data_dir, "shots").filter(has_features())
    encoding = _load_or_fit_encoding(
        open_output_store(spark, output_dir), data_dir, refit=True
    )
    return encoding.index(shots_df).select(
        "shot_id",
        *INDEX_COLUMNS,
        F.lit(encoding.width).alias("width"),
        encoding.active_slots().alias("active_slots"),
    )


def encoding_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show every encoding stage, from labels to assembled vector, for each feature combination."""
    shot_counts = aggregate_shot_counts(read_table(spark, data_dir, "shots"))
    one_hot_cols = {
        f"{column}_encoded": shot_counts.encoding.one_hot(column) for column in FEATURES
    }
    return (
        shot_counts.encoding.index(shot_counts.rows)
        .select(*FEATURES, F.col(COUNT).alias("n_shots"), *INDEX_COLUMNS)
        .withColumns(one_hot_cols)
        .withColumn("features", F.concat(*one_hot_cols))
    )


def encode_new_shots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refit: bool = False,
) -> DataFrame:
    """Index the shot feed with the saved encoding. Unseen categories get the next unused index.

    The shots table is read only if ``output_dir`` has no saved encoding or ``refit`` is set.
    """
    encoding = _load_or_fit_encoding(
        open_output_store(spark, output_dir), data_dir, refit
    )
    indices = [
        F.coalesce(index_column(column), F.lit(size)).alias(index_column(column))
        for column, size in encoding.sizes.items()
    ]
    n_unknown = sum(F.isnull(index_col).cast("int") for index_col in INDEX_COLUMNS)
    feed_df = encoding.index(read_table(spark, data_dir, "shot_feed"))
    return feed_df.select("delivery_id", *indices, n_unknown.alias("n_unknown"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign shots to the train or test split, and training shots to folds, by hashing their id."""
    is_train = F.col(IN_TRAINING)
    shots_df = read_table(spark, data_dir, "shots").select("shot_id", training_flag())
    return shots_df.select(
        "shot_id",
        split_name(is_train).alias("split"),
        F.when(is_train, assign_fold("shot_id")).alias("fold"),
    )


def cohort_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each cohort 80/20 by seeded per-row sampling, for use when shot ids are unreliable."""
    # Assign the split before the roster join, whose shuffle may reorder rows on a retry.
    split_df = read_table(spark, data_dir, "shots").select(
        "shot_id",
        "season",
        "player_name",
        split_name(random_train_flag()).alias("split"),
    )
    cohort_df = with_cohort(split_df, read_table(spark, data_dir, "all_stars"))
    return cohort_df.select("shot_id", "season", COHORT, "split")


def feature_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shots per category, cohort and split, to identify weights with low support."""
    shots_df = read_cohort_shots(spark, data_dir).filter(has_features())
    is_all_star = F.col(COHORT) == 1
    is_train = F.col(IN_TRAINING)
    return (
        unpivot_labels(tally(shots_df, *FEATURES, COHORT, training_flag()), FEATURES)
        .groupBy("column_name", "label")
        .agg(
            count_where(is_all_star & is_train).alias("as_train"),
            count_where(is_all_star & ~is_train).alias("as_test"),
            count_where(~is_all_star & is_train).alias("non_as_train"),
            count_where(~is_all_star & ~is_train).alias("non_as_test"),
        )
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate one-hot features from different columns, since collinear features share weight."""
    shot_counts = aggregate_shot_counts(read_table(spark, data_dir, "shots"))
    return indicator_correlations(shot_counts.rows, shot_counts.encoding)


def feature_outcome_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each categorical column's association with shot outcome, for feature selection."""
    counts_df = tally(
        read_labelled_shots(spark, data_dir), *CANDIDATE_FEATURES, OUTCOME
    )
    association_df = outcome_association(counts_df, CANDIDATE_FEATURES, OUTCOME)
    return association_df.withColumnRenamed(COUNT, "n_shots")


JOBS = (
    category_dictionary,
    feature_names,
    feature_vectors,
    encoding_inspection,
    encode_new_shots,
    train_test_split,
    cohort_random_split,
    feature_support,
    feature_correlations,
    feature_outcome_association,
)
