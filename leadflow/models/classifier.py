"""Logistic regression over named features, shared by the binary classification models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from leadflow.session import materialize

# Feature hashing needs no vocabulary, so the model size is fixed and unseen categories cause no errors.
_HASH_BUCKETS = 2**12

# Each weight has a Gaussian prior with this standard deviation, in log-odds. This shrinks rare categories
# towards the mean, while ``signal_feature`` columns are scaled up to weaken their regularisation.
_PRIOR_STDDEV = 0.3
_SIGNAL_SCALE = 5.0

# Round probabilities to mask floating-point noise from the order in which tasks sum the gradients.
_DECIMALS = 5


def signal_feature(expression: str) -> Column:
    """Build a weakly regularised feature from a boolean or small numeric expression. Nulls become 0."""
    return expr(f"coalesce(double({expression}), 0) * {_SIGNAL_SCALE}D")


def fit(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a model that predicts the boolean ``label_col`` from string and ``signal_feature`` columns."""
    # Aggregate duplicate examples into weighted rows, so the cost per iteration does not grow with traffic.
    train_df = examples.groupBy(
        *feature_cols, col(label_col).cast("double").alias("label")
    ).count()
    # Add one featureless example per class to keep the parameters finite when a class is absent.
    priors = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) label", "1L count"
    )
    train_df = materialize(train_df.unionByName(priors, allowMissingColumns=True))
    total_weight = train_df.agg(F.sum("count")).first()[0]

    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=_HASH_BUCKETS
    )
    l2_penalty = 1 / (_PRIOR_STDDEV**2 * total_weight)
    regression = LogisticRegression(
        weightCol="count", regParam=l2_penalty, standardization=False, maxIter=25
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(train_df))])


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    probability = F.round(vector_to_array(col("probability"))[1], _DECIMALS)
    return model.transform(df).select(*df.columns, probability.alias(output_col))


def evaluate_predictions(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return a single row with the ROC AUC and mean squared error (Brier score) of the predictions.

    ``constant_squared_error`` is a baseline: the error of the best constant prediction.
    """
    # Rounding bounds the number of distinct probabilities, so the unpartitioned window stays small.
    label_counts = predictions.groupBy(col(probability_col).alias("p")).agg(
        expr(f"double(count_if({label_col})) AS yes"),
        expr(f"double(count_if(NOT {label_col})) AS no"),
    )
    return label_counts.withColumn(
        "no_below", expr("sum(no) OVER (ORDER BY p) - no / 2")
    ).selectExpr(
        "bigint(coalesce(sum(yes + no), 0)) AS examples",
        "bigint(coalesce(sum(yes), 0)) AS positives",
        "try_divide(sum(yes * no_below), sum(yes) * sum(no)) AS area_under_roc",
        "sum(yes * pow(1 - p, 2) + no * pow(p, 2)) / sum(yes + no) AS squared_error",
        "sum(yes) * sum(no) / pow(sum(yes + no), 2) AS constant_squared_error",
    )


def save(model: PipelineModel, metrics: DataFrame, folder: str) -> None:
    """Save a model and its evaluation metrics to the new directory ``folder``."""
    model.save(f"{folder}/model")
    metrics.write.parquet(f"{folder}/quality")


def load(folder: str) -> PipelineModel:
    """Load the model that ``save`` wrote to ``folder``."""
    return PipelineModel.load(f"{folder}/model")


def load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Load the evaluation metrics that ``save`` wrote to ``folder``."""
    return spark.read.parquet(f"{folder}/quality")
