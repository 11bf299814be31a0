"""Predict whether a request's next attempt will succeed, based on its attempt history and its lead."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leadflow.models import classifier
from leadflow.models.lead_refusal import HAS_DEFECT, REFUSAL_CODES
from leadflow.session import materialize

# A failed retry embeds the downstream API's status code in its response body.
_DOWNSTREAM_CODE = (
    "try_cast(regexp_extract(response_body, 'Status code: ([0-9]+)') AS int)"
)

_ANSWER_KIND = f"""
    CASE WHEN outcome_code BETWEEN 200 AND 299 THEN 'taken'
         WHEN {_DOWNSTREAM_CODE} IN {REFUSAL_CODES} THEN 'refused'
         ELSE 'failed' END"""

# Window partitions stay small: a request has only a few attempts, with one row each.
_PRIOR_ATTEMPTS_WINDOW = "OVER (PARTITION BY request_id ORDER BY attempt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

_SIGNALS = {
    "is_repeat": "attempt > 1",
    "attempts_used": "least(greatest(attempt, 1), 9) / 4",
    "was_refused": "refusals > 0",
    "was_refused_again": "refusals > 1",
    "last_was_refused": "last_answer = 'refused'",
    "was_taken": "takes > 0",
    "last_was_taken": "last_answer = 'taken'",
    "lead_is_flawed": "flawed",
    "lead_is_unknown": "flawed IS NULL",
    "flaw_was_refused": "flawed AND refusals > 0",
}
FEATURES = [*_SIGNALS, "source"]


def summarize_attempts(outcomes: DataFrame, payloads: DataFrame) -> DataFrame:
    """Classify each attempt's response and join the lead attributes from its queued payload."""
    attempts = outcomes.selectExpr(
        "request_id",
        "attempt",
        "responded_at",
        "last_retry_status = 'Success' AS succeeded",
        f"{_ANSWER_KIND} AS answer",
    )
    leads = payloads.selectExpr(
        "request_id", f"({HAS_DEFECT}) IS TRUE AS flawed", "lead.Id.Source AS source"
    )
    return attempts.join(leads, "request_id", "left")


def features(attempts: DataFrame) -> DataFrame:
    """Add point-in-time features to summarized attempts, using only data available before each attempt.

    An attempt's own ``answer`` is not used, so a row without one can represent a future attempt.
    """
    history = attempts.selectExpr(
        "*",
        f"count_if(answer = 'refused') {_PRIOR_ATTEMPTS_WINDOW} AS refusals",
        f"count_if(answer = 'taken') {_PRIOR_ATTEMPTS_WINDOW} AS takes",
        f"last(answer) {_PRIOR_ATTEMPTS_WINDOW} AS last_answer",
    )
    return history.withColumns(
        {name: classifier.signal_feature(expr) for name, expr in _SIGNALS.items()}
    )


def predict(model: PipelineModel, attempt_features: DataFrame) -> DataFrame:
    """Add ``success_probability`` to the result of ``features``."""
    return classifier.with_probability(attempt_features, model, "success_probability")


def train_and_test(
    outcomes: DataFrame, payloads: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Train on attempts with a response before ``cutoff`` and return predictions for the later ones.

    The model and its test metrics are saved to the new directory ``model_dir``.
    """
    attempts = materialize(summarize_attempts(outcomes, payloads))
    is_train = col("responded_at") < cutoff

    model = classifier.fit(features(attempts.filter(is_train)), FEATURES, "succeeded")
    predictions = predict(model, features(attempts).filter(~is_train)).select(
        "request_id", "attempt", "succeeded", "success_probability"
    )
    classifier.save(
        model,
        classifier.evaluate_predictions(
            predictions, "succeeded", "success_probability"
        ),
        model_dir,
    )
    return predictions
