"""Toxicity severity grading using cumulative-link ordinal regression on sparse text features.

The model is ``P(grade > k) = sigmoid(w . x - threshold[k])``, with ordered thresholds and one weight
vector shared by all grades. ``x`` indicates which words and word prefixes occur in a text. Weights are
non-negative and scores are not normalised by length, so benign text cannot dilute toxic content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    greatest,
    lit,
    log,
    max_by,
    when,
)

from leadflow.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    find_run_starts,
    slice_by_bytes,
)
from leadflow.llm.documents import clean_text, select_texts
from leadflow.llm.fitting import sample_balanced, minimize, sigmoid
from leadflow.llm.words import hash_strings, split_words
from leadflow.session import materialize

# Word prefixes of these lengths are also features, so that inflected forms of a word share weights.
_STEM_LENGTHS = (4, 5, 6)

# A G statistic of 15 occurs by chance for about one feature in 10,000.
_MIN_G_STATISTIC = 15.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model with ``weights`` for the hashed ``features`` and ``thresholds`` between ascending ``grades``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of each grade for each linear score ``w . x``."""
        return -np.diff(sigmoid(scores[:, None] - self.thresholds), prepend=1, append=0)

    def judge(self, text: Column) -> Column:
        """Predict the struct ``(severity, p_toxic, grade)`` for a non-null text column."""

        @arrow_udf("severity double, p_toxic double, grade int")
        def predict_batch(batch: pa.Array) -> pa.Array:
            rows, columns = _build_feature_matrix(batch, self.features)
            probs = self.probabilities(
                np.bincount(rows, self.weights[columns], len(batch))
            )
            predictions = {
                "severity": probs @ self.grades,
                "p_toxic": probs[:, self.grades > 0].sum(axis=1).clip(0, 1),
                "grade": self.grades[(probs.cumsum(axis=1) < 0.5).sum(axis=1)].astype(
                    np.int32
                ),
            }
            return pa.record_batch(predictions).to_struct_array()

        return predict_batch(text)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a toxicity model.

    Training uses a sample of at most ``max_rows`` labelled documents, balanced by grade and reweighted
    to the original distribution, and the ``max_features`` features most associated with toxicity.
    ``sparsity`` is the L1 penalty and ``shrinkage`` the L2 penalty. L2 spreads weight over all offensive
    words in a text, whereas L1 alone would select just enough of them to fit the sample.
    """

    max_rows: int = 30_000
    max_features: int = 2048
    sparsity: float = 0.1
    shrinkage: float = 0.1


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on ``labels (doc_id, grade)``, where 0 is harmless and higher integers are more severe.

    Labels containing nulls are ignored. If an ID or text has several grades, the highest is used.
    Without toxic examples, the model classifies everything as harmless.
    """
    sample = _sample_training_data(docs, labels, config.max_rows)
    return _fit_sample(sample, _select_features(sample, config.max_features), config)


def fit_on_flags(
    docs: DataFrame,
    flags: DataFrame,
    min_severe_words: int = 3,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit an ordinal model on binary ``flags (doc_id, toxic)``. Nulls and duplicates are handled as in ``fit``.

    A binary model first identifies offensive words: those that make a text toxic on their own. A flagged
    document is graded severe (2) if it has at least ``min_severe_words`` distinct ones, otherwise mild (1).
    """
    labels = flags.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("grade")
    )
    sample = _sample_training_data(docs, labels, config.max_rows)
    features = _select_features(sample, config.max_features)
    binary_model = _fit_sample(sample, features, config)

    @arrow_udf("long")
    def count_offensive_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _count_offensive_words(batch[chunk], binary_model)
                    for chunk in slice_by_bytes(batch)
                ]
            )
        )

    severity = when(count_offensive_udf("text") >= min_severe_words, 2).otherwise(1)
    regraded_df = materialize(sample.filter("grade = 1").withColumn("grade", severity))
    return _fit_sample(sample.filter("grade = 0").union(regraded_df), features, config)


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Return ``(doc_id, toxic, severity, p_toxic, grade)`` for every row, including duplicates, without a shuffle.

    ``severity`` is the expected grade and ``grade`` the median. A text is ``toxic`` if the probability of
    a grade above 0 exceeds ``threshold``. A null or empty text is scored as a text with no features.
    """
    scored_df = docs.select("doc_id", model.judge(clean_text(docs)).alias("verdict"))
    return scored_df.select(
        "doc_id", (col("verdict.p_toxic") > threshold).alias("toxic"), "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score`` classifies as toxic, preserving all columns."""
    return docs.filter(model.judge(clean_text(docs))["p_toxic"] <= threshold)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample distinct texts with their ``grade`` and weight ``stands_for`` (labelled documents represented)."""
    valid_labels = labels.select("doc_id", col("grade").cast("int")).dropna()
    doc_grades = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    )
    labelled_df = select_texts(docs).join(
        broadcast(sample_balanced(doc_grades, "grade", max_rows)), "doc_id"
    )
    deduped_df = labelled_df.groupBy("text").agg(
        F.max("grade").alias("grade"), max_by("stands_for", "grade")
    )
    return materialize(deduped_df.toDF("text", "grade", "stands_for"))


def _fit_sample(
    sample: DataFrame, features: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    @arrow_udf("array<int>")
    def get_feature_indices(batch: pa.Array) -> pa.Array:
        rows, columns = _build_feature_matrix(batch, features)
        return to_list_array(
            columns.astype(np.int32),
            sizes_to_offsets(np.bincount(rows, minlength=len(batch))),
        )

    examples = sample.groupBy(
        "grade", get_feature_indices("text").alias("present")
    ).agg(F.sum("stands_for").alias("n"), F.min("stands_for").alias("unit"))
    table = (
        examples.orderBy(desc("n"), "grade", "present").limit(config.max_rows).toArrow()
    )
    grades = np.union1d([0], table["grade"].to_numpy())
    # Give examples of the rarest grade weight 1, so regularisation strength does not depend on the label count.
    min_sample_weight = table["unit"].to_numpy().min(initial=np.inf)
    weights, thresholds = _fit_cumulative_link(
        pc.list_parent_indices(table["present"]).to_numpy(),
        pc.list_flatten(table["present"]).to_numpy(),
        np.searchsorted(grades, table["grade"].to_numpy()),
        table["n"].to_numpy() / min_sample_weight,
        (len(features), len(grades) - 1),
        config,
    )
    return ToxicityModel(
        features[weights > 0], weights[weights > 0], thresholds, grades
    )


def _extract_word_features(
    batch: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct ``(row, word_id)`` pairs and each word's feature hashes (full word, then prefixes)."""
    words = split_words(batch)
    rows, word_ids = _distinct_pairs(offsets_to_segment_ids(words.offsets), words.index)
    stems = [
        pc.utf8_slice_codeunits(words.vocabulary, 0, length) for length in _STEM_LENGTHS
    ]
    hashes = hash_strings(words.vocabulary)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    stem_hashes = [
        np.where(lengths >= n, ~hash_strings(stem), hashes)
        for n, stem in zip(_STEM_LENGTHS, stems)
    ]
    return rows, word_ids, np.stack([hashes, *stem_hashes], axis=1).view(np.int64)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(left << 32 | right, axis=None)
    packed = packed[find_run_starts(packed)]
    return packed >> 32, packed & 0xFFFFFFFF


def _columns(hashes: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``features``, or -1 if it is absent."""
    return (
        pc.index_in(hashes.ravel(), pa.array(features, pa.int64()))
        .fill_null(-1)
        .to_numpy()
        .reshape(hashes.shape)
    )


def _build_feature_matrix(
    batch: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the sparse binary document-feature matrix as sorted ``(row, column)`` coordinates."""
    pairs = []
    for chunk in slice_by_bytes(batch):
        rows, word_ids, hashes = _extract_word_features(batch[chunk])
        columns = _columns(hashes, features)[word_ids]
        pairs.append(
            _distinct_pairs(
                chunk.start + rows[np.nonzero(columns >= 0)[0]], columns[columns >= 0]
            )
        )
    return tuple(np.concatenate(pairs, axis=1))


def _count_offensive_words(batch: pa.Array, model: ToxicityModel) -> np.ndarray:
    rows, word_ids, hashes = _extract_word_features(batch)
    weights = np.append(model.weights, 0)[_columns(hashes, model.features)]
    weights[:, 1:] *= hashes[:, 1:] != hashes[:, :1]
    is_offensive = model.probabilities(weights.sum(axis=1))[:, 0] < 0.5
    return np.bincount(rows[is_offensive[word_ids]], minlength=len(batch))


def _select_features(sample: DataFrame, limit: int) -> np.ndarray:
    """Select the top features by G-test among those at least twice as frequent in toxic texts."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                rows, word_ids, hashes = _extract_word_features(batch["text"][chunk])
                encoded = pa.array(hashes.ravel()).dictionary_encode()
                rows, codes = _distinct_pairs(
                    rows[:, None],
                    encoded.indices.to_numpy().reshape(hashes.shape)[word_ids],
                )
                is_toxic = (batch["grade"][chunk].to_numpy() > 0)[rows]
                counts = [
                    np.bincount(codes[mask], minlength=len(encoded.dictionary))
                    for mask in (is_toxic, ~is_toxic)
                ]
                yield pa.record_batch(
                    [encoded.dictionary, *counts], ["feature", "toxic", "harmless"]
                )

    n_toxic, n_harmless = sample.selectExpr(
        "count_if(grade > 0)", "count_if(grade <= 0)"
    ).first()
    toxic = col("toxic")
    harmless = col("harmless")
    counts = (
        sample.mapInArrow(count_features, "feature long, toxic long, harmless long")
        .groupBy("feature")
        .agg(F.sum(toxic).alias("toxic"), F.sum(harmless).alias("harmless"))
    )
    split_log_likelihood = _log_likelihood(toxic, harmless) + _log_likelihood(
        n_toxic - toxic, n_harmless - harmless
    )
    g_statistic = 2 * (
        split_log_likelihood - _log_likelihood(lit(n_toxic), lit(n_harmless))
    )
    candidates = counts.filter(
        (toxic * n_harmless >= 2 * harmless * n_toxic)
        & (g_statistic >= _MIN_G_STATISTIC)
    )
    top_features = candidates.orderBy(g_statistic.desc(), "feature").limit(limit)
    return np.array([row.feature for row in top_features.collect()], np.int64)


def _log_likelihood(n_pos: Column, n_neg: Column) -> Column:
    """Compute the Bernoulli log-likelihood of two counts under their empirical proportions."""
    pos_term, neg_term, total_term = (
        n * log(greatest(n, lit(1))) for n in (n_pos, n_neg, n_pos + n_neg)
    )
    return pos_term + neg_term - total_term


def _fit_cumulative_link(
    rows: np.ndarray,
    columns: np.ndarray,
    levels: np.ndarray,
    sample_weights: np.ndarray,
    shape: tuple[int, int],
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalised maximum likelihood. ``shape`` gives the number of each."""
    n_weights, n_thresholds = shape
    min_gaps = 0.01 * np.arange(n_thresholds)

    def gradient(params: np.ndarray) -> np.ndarray:
        scores = np.bincount(rows, params[columns], len(levels))
        cutpoints = np.concatenate([[-np.inf], params[n_weights:], [np.inf]])
        lower = cutpoints[levels]
        upper = cutpoints[levels + 1]
        # The likelihood factors into sigmoid(score - lower) * sigmoid(upper - score) * (1 - exp(lower - upper)).
        p_below = sigmoid(lower - scores)
        p_above = sigmoid(scores - upper)
        gap_term = 1 / np.expm1(upper - lower)
        penalty_grad = config.sparsity + config.shrinkage * params[:n_weights]
        weight_grad = (
            np.bincount(
                columns, (sample_weights * (p_above - p_below))[rows], n_weights
            )
            + penalty_grad
        )
        lower_grad = np.bincount(
            levels, sample_weights * (p_below + gap_term), n_thresholds + 1
        )
        neg_upper_grad = np.bincount(
            levels, sample_weights * (p_above + gap_term), n_thresholds + 1
        )
        return np.concatenate([weight_grad, lower_grad[1:] - neg_upper_grad[:-1]])

    def constrain(params: np.ndarray) -> np.ndarray:
        ordered_thresholds = (
            np.maximum.accumulate(params[n_weights:] - min_gaps) + min_gaps
        )
        return np.concatenate([np.maximum(params[:n_weights], 0), ordered_thresholds])

    initial_params = np.concatenate([np.zeros(n_weights), np.arange(n_thresholds)])
    return tuple(
        np.split(minimize(gradient, initial_params, constrain=constrain), [n_weights])
    )
