"""Compare binary classifier families on the same aggregated training and test data."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.ml.classification import (
    Classifier,
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlab.frames import create_small_dataframe
from courtlab.operators.encoding import Encoding
from courtlab.operators.logistic import (
    classify,
    fit_logistic,
    adjust_reg_param_for_weights,
)
from courtlab.operators.metrics import (
    confusion_counts,
    ranking_metrics,
    add_classification_metrics,
)
from courtlab.operators.tally import COUNT, count_where
from courtlab.session import run_concurrently

# Fits on training counts and returns the test counts with a ``score`` and a 0/1 ``prediction``.
ModelFamily = Callable[[DataFrame, DataFrame], DataFrame]

# Upper bound only: the SVM's loss converges long before this many iterations.
SVM_ITERATIONS = 1000
BOOSTED_TREES = 20


def standard_families(
    encoding: Encoding,
    label_col: str,
    reg_param: float,
    seed: int,
    svm_iterations: int = SVM_ITERATIONS,
    boosted_trees: int = BOOSTED_TREES,
) -> dict[str, ModelFamily]:
    """Return the logistic regression, linear SVM, decision tree and gradient boosting families.

    The two linear models use the same regularization strength.
    """
    column_params = {"labelCol": label_col, "weightCol": COUNT}

    def fit_predict_logistic(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        model = fit_logistic(train_df, encoding, label_col, reg_param)
        return classify(model, test_df).withColumnRenamed("probability", "score")

    def fit_predict_mllib(
        estimator: Classifier, score_col: str, train_df: DataFrame, test_df: DataFrame
    ) -> DataFrame:
        scored_df = estimator.fit(encoding.vectorize(train_df)).transform(
            encoding.vectorize(test_df)
        )
        return scored_df.select(
            *test_df.columns,
            vector_to_array(score_col)[1].alias("score"),
            F.col("prediction").cast("int"),
        )

    def fit_predict_svm(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        n, sum_squared_counts = train_df.agg(
            count_where(), F.sum(F.pow(COUNT, 2))
        ).first()
        penalty = adjust_reg_param_for_weights(reg_param, n, sum_squared_counts)
        estimator = LinearSVC(regParam=penalty, maxIter=svm_iterations, **column_params)
        return fit_predict_mllib(estimator, "rawPrediction", train_df, test_df)

    tree = DecisionTreeClassifier(maxDepth=5, seed=seed, **column_params)
    gbt = GBTClassifier(
        maxDepth=5, maxIter=boosted_trees, stepSize=0.3, seed=seed, **column_params
    )
    return {
        "logistic_regression": fit_predict_logistic,
        "linear_svm": fit_predict_svm,
        "decision_tree": partial(fit_predict_mllib, tree, "probability"),
        "boosted_trees": partial(fit_predict_mllib, gbt, "probability"),
    }


def compare_families(
    train_df: DataFrame,
    test_df: DataFrame,
    label_col: str,
    families: Mapping[str, ModelFamily],
) -> DataFrame:
    """Return one row per ``model`` with its test AUC, confusion counts and classification metrics.

    The result is empty unless the training data contains both classes.
    """
    spark = train_df.sparkSession
    n_train, n_classes = train_df.agg(
        count_where(), F.count_distinct(label_col)
    ).first()

    def fit_predict_family(name: str) -> DataFrame:
        return families[name](train_df, test_df).withColumn("model", F.lit(name))

    if n_classes < 2:
        schema = f"{test_df.schema.toDDL()}, score double, prediction int, model string"
        scored_df = create_small_dataframe(spark, [], schema)
    else:
        family_dfs = run_concurrently(
            spark, [partial(fit_predict_family, name) for name in families]
        )
        scored_df = reduce(DataFrame.unionByName, family_dfs)
    metrics_df = ranking_metrics(
        scored_df, label_col, "score", ["model"], also=confusion_counts(label_col)
    )
    size_cols = F.lit(n_train).cast("long").alias("n_train"), F.col(COUNT).alias(
        "n_test"
    )
    return add_classification_metrics(
        metrics_df.select("model", *size_cols, "auc", "tp", "fp", "fn", "tn")
    )
