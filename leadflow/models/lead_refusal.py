"""Predict from a lead's content whether the downstream API will refuse it."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from leadflow.functions import json_text
from leadflow.functions.evaluation import evaluate_once
from leadflow.models import classifier
from leadflow.operators.authentication import filter_first_time_submissions
from leadflow.session import materialize
from leadflow.sources.schemas import LEAD_SCHEMA

# Status codes the downstream API returns when the lead itself is invalid.
REFUSAL_CODES = (400, 422)

# SQL predicates that detect data quality defects in the ``lead`` struct column.
DEFECT_CONDITIONS = {
    "unreadable": "lead IS NULL",
    "no_id": "lead.Id IS NULL",
    "no_sequence": "coalesce(lead.Id.Sequence, '') = ''",
    "no_source": "coalesce(lead.Id.Source, '') = ''",
    "no_name": "coalesce(lead.Id.Name, '') = ''",
    "no_value": "coalesce(lead.Val, '') = ''",
    "value_is_no_text": r"lead.Val RLIKE r'\A(?:[\[{]|(?:true|false|[-+.eE0-9]+)\z)'",
    "value_is_huge": "length(lead.Val) > 500",
}
HAS_DEFECT = " OR ".join(DEFECT_CONDITIONS.values())

_SIGNALS = {**DEFECT_CONDITIONS, "flawed": HAS_DEFECT}
FEATURES = [*_SIGNALS, "source"]


def features(submissions: DataFrame) -> DataFrame:
    """Return one row per submission with ``seq``, ``received_at`` and the features extracted from its body."""
    parsed = submissions.withColumn(
        "lead", evaluate_once(json_text.parse_json_object(col("body"), LEAD_SCHEMA))
    )
    return parsed.select(
        "seq",
        "received_at",
        *(
            classifier.signal_feature(condition).alias(name)
            for name, condition in _SIGNALS.items()
        ),
        expr("lead.Id.Source AS source"),
    ).distinct()


def predict(model: PipelineModel, lead_features: DataFrame) -> DataFrame:
    """Add ``refusal_probability`` to the result of ``features``."""
    return classifier.with_probability(lead_features, model, "refusal_probability")


def train_and_test(
    submissions: DataFrame, results: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Train on leads received before ``cutoff`` and return predictions for the rest.

    Only first-time submissions that the API actually evaluated are used; errors and outages are
    excluded. The model and its test metrics are saved to the new directory ``model_dir``.
    """
    evaluated = results.filter("error_kind IS NULL AND status_code < 500")
    labels = evaluated.select(
        "seq", col("status_code").isin(*REFUSAL_CODES).alias("refused")
    ).distinct()
    examples = materialize(
        features(filter_first_time_submissions(submissions)).join(labels, "seq")
    )
    is_train = col("received_at") < cutoff

    model = classifier.fit(examples.filter(is_train), FEATURES, "refused")
    predictions = predict(model, examples.filter(~is_train)).select(
        "seq", "refused", "refusal_probability"
    )
    classifier.save(
        model,
        classifier.evaluate_predictions(predictions, "refused", "refusal_probability"),
        model_dir,
    )
    return predictions
