"""PII detection by weak supervision, using only built-in Spark functions.

Regexes extract candidate spans, and the labelers in ``pii_labelers`` vote on them. Spark counts each
combination of votes and features across the corpus; the result is bounded by the number of combinations,
regardless of corpus size. From these counts, expectation-maximisation (Dawid and Skene, 1979) estimates
each labeler's reliability per PII kind, without ground-truth labels. The resulting soft labels train
a logistic span classifier, which runs as a column expression. Span detection requires no shuffle.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    exp,
    flatten,
    from_json,
    inline,
    least,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from leadflow.functions.evaluation import bind, evaluate_once
from leadflow.llm.arrays import running_sums
from leadflow.llm.documents import select_texts
from leadflow.llm.fitting import minimize, sigmoid
from leadflow.llm.pii_labelers import PII_KINDS, LABELERS, PiiKind

_CONTEXT_CHARS = 48
_LENGTH_CLASSES = 4
_WORD_CLASSES = 16

# Cardinality of each feature: intercept, labeler votes, span length bucket and hashed preceding word.
_FEATURE_SIZES = (1, *[3] * len(LABELERS), _LENGTH_CLASSES, _WORD_CLASSES)
_FEATURE_OFFSETS = np.cumsum((0, *_FEATURE_SIZES[:-1]))

# Pseudo-counts (negative, abstain, positive) for non-PII and PII spans. The prior is that labelers beat chance.
_PRIOR_VOTES = np.array([[25.0, 74.0, 1.0], [3.0, 67.0, 30.0]])


@dataclass(frozen=True)
class SpanModel:
    """Estimated class priors, ``vote_rates[kind, labeler, is_pii, vote + 1]`` and classifier weights per kind."""

    personal_shares: np.ndarray
    vote_rates: np.ndarray
    weights: np.ndarray

    def reliabilities(self) -> dict[tuple[str, str], float]:
        """Return the estimated accuracy for each kind and labeler, excluding abstentions."""
        priors = np.stack([1 - self.personal_shares, self.personal_shares], axis=1)
        joint = self.vote_rates * priors[:, None, :, None]
        accuracy = (joint[..., 0, 0] + joint[..., 1, 2]) / joint[..., ::2].sum(
            axis=(2, 3)
        )
        return dict(
            zip(
                itertools.product([kind.name for kind in PII_KINDS], LABELERS),
                accuracy.ravel().tolist(),
            )
        )


def fit(docs: DataFrame) -> SpanModel:
    """Fit the label model and classifier on all candidate spans, falling back to the priors if there are none."""
    candidates = select_texts(docs).select(inline(_find_all_candidates(col("text"))))
    count_rows = sorted(candidates.groupBy("kind", "features").count().collect())
    table = np.array(
        [(kind, *features, count) for kind, features, count in count_rows], np.int64
    )
    table = table.reshape(-1, len(_FEATURE_SIZES) + 2)
    return fit_from_counts(table[:, 0], table[:, 1:-1], table[:, -1])


def fit_from_counts(
    kinds: np.ndarray, features: np.ndarray, counts: np.ndarray
) -> SpanModel:
    """Fit the model from the occurrence ``counts`` of each combination of kind and features."""
    vote_cols = slice(1, 1 + len(LABELERS))
    priors, vote_rates = _fit_label_model(kinds, features[:, vote_cols], counts)

    # Add every vote combination as a low-weight synthetic sample so the classifier generalises to unseen text.
    length_buckets = range(_LENGTH_CLASSES)
    synthetic = np.array(
        list(
            itertools.product(
                range(len(PII_KINDS)),
                [0],
                *[range(3)] * len(LABELERS),
                length_buckets,
                [0],
            )
        )
    )
    synthetic[:, -1] = np.random.default_rng(0).integers(
        _WORD_CLASSES, size=len(synthetic)
    )
    kinds = np.append(kinds, synthetic[:, 0])
    features = np.concatenate([features, synthetic[:, 1:]])
    counts = np.append(counts, np.full(len(synthetic), 0.05))
    soft_labels = _compute_posterior(priors, vote_rates, kinds, features[:, vote_cols])
    return SpanModel(
        priors, vote_rates, _train_classifier(kinds, features, soft_labels, counts)
    )


def find_pii_spans(
    docs: DataFrame, model: SpanModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row, including duplicates. A null or empty text has no spans.

    A span is ``(kind, start, end, probability, by_rule)``, with code point offsets and an exclusive end.
    Spans follow the order of ``PII_KINDS``, then start; spans of different kinds may overlap. Email and IP
    addresses, card numbers and international phone numbers are detected ``by_rule`` and always reported.
    The other kinds are reported if the classifier's probability exceeds ``threshold``.
    """
    weights = from_json(lit(str(model.weights.tolist())), "array<array<double>>")
    kind_names = lit([kind.name for kind in PII_KINDS])
    feature_offsets = lit(_FEATURE_OFFSETS.tolist())

    def classify_candidate(candidate: Column) -> Column:
        kind_weights = weights[candidate["kind"]]
        terms = zip_with(
            candidate["features"],
            feature_offsets,
            lambda value, offset: kind_weights[offset + value],
        )
        probability = 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, x: acc + x)))
        span = struct(
            kind_names[candidate["kind"]].alias("kind"),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            probability.alias("probability"),
            candidate["passes_rule"].isNotNull().alias("by_rule"),
        )
        return when(coalesce(candidate["passes_rule"], probability > threshold), span)

    spans = array_compact(
        transform(_find_all_candidates(col("text")), classify_candidate)
    )
    return select_texts(docs).select("doc_id", evaluate_once(spans).alias("spans"))


def _find_all_candidates(text: Column) -> Column:
    hints = list(dict.fromkeys(kind.hint for kind in PII_KINDS))

    def find_prefiltered_candidates(hint_matches: Column) -> Column:
        by_kind = [
            when(hint_matches[hints.index(kind.hint)], _find_candidates(text, kind))
            for kind in PII_KINDS
        ]
        return flatten(array_compact(array(*by_kind)))

    return bind(
        array(*(text.rlike(hint) for hint in hints)), find_prefiltered_candidates
    )


def _find_candidates(text: Column, kind: PiiKind) -> Column:
    """Return the matches for a PII kind as ``(kind, start, end, passes_rule, features)``, or null if there are none.

    No Spark function returns all match offsets, so they are computed as running sums of match and gap lengths.
    """

    def build_candidate(
        value: Column, end: Column, before: Column, after: Column
    ) -> Column:
        preceding_word = lower(
            regexp_extract(before, r"(?<!\p{L})(\p{L}++)\P{L}*+$", 1)
        )
        features = array(
            lit(0),
            *(vote + 1 for vote in kind.votes(value, before, after)),
            least((length(value) / 12).cast("int"), lit(_LENGTH_CLASSES - 1)),
            pmod(F.hash(preceding_word), lit(_WORD_CLASSES)),
        )
        return struct(
            lit(PII_KINDS.index(kind)).alias("kind"),
            (end - length(value)).alias("start"),
            end.alias("end"),
            (kind.rule(value) if kind.rule else lit(None).cast("boolean")).alias(
                "passes_rule"
            ),
            features.alias("features"),
        )

    def locate_candidates(values: Column, gaps: Column) -> Column:
        ends = running_sums(
            transform(values, lambda value, i: length(gaps[i]) + length(value))
        )
        context_chars = lit(_CONTEXT_CHARS)
        return transform(
            ends,
            lambda end, i: build_candidate(
                values[i],
                end,
                right(gaps[i], context_chars),
                left(gaps[i + 1], context_chars),
            ),
        )

    return bind(
        regexp_extract_all(text, lit(kind.pattern), 0),
        lambda values: when(
            size(values) > 0,
            bind(
                split(text, kind.pattern), lambda gaps: locate_candidates(values, gaps)
            ),
        ),
    )


def _fit_label_model(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, n_iterations: int = 100
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the PII prior per kind and the labelers' vote rates with EM, initialised by majority vote."""
    posterior = sigmoid(2.0 * (votes - 1).sum(axis=1)) * (votes == 2).any(axis=1)
    for _ in range(n_iterations):
        vote_counts = np.tile(_PRIOR_VOTES, (len(PII_KINDS), len(LABELERS), 1, 1))
        for label, probability in enumerate((1 - posterior, posterior)):
            np.add.at(
                vote_counts,
                (kinds[:, None], np.arange(len(LABELERS)), label, votes),
                (counts * probability)[:, None],
            )
        vote_rates = vote_counts / vote_counts.sum(axis=-1, keepdims=True)
        priors = vote_counts[:, 0, 1].sum(axis=-1) / vote_counts[:, 0].sum(axis=(1, 2))
        posterior = _compute_posterior(priors, vote_rates, kinds, votes)
    return priors, vote_rates


def _compute_posterior(
    priors: np.ndarray, vote_rates: np.ndarray, kinds: np.ndarray, votes: np.ndarray
) -> np.ndarray:
    """Return each span's PII probability. Spans with no positive vote get 0, which prevents label switching."""
    log_ratios = np.log(vote_rates[:, :, 1] / vote_rates[:, :, 0])[
        kinds[:, None], np.arange(len(LABELERS)), votes
    ]
    return sigmoid(np.log(priors / (1 - priors))[kinds] + log_ratios.sum(axis=1)) * (
        votes == 2
    ).any(axis=1)


def _train_classifier(
    kinds: np.ndarray, features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on one-hot features with soft labels, returning one row of weights per kind."""
    n_features = sum(_FEATURE_SIZES)
    columns = kinds[:, None] * n_features + _FEATURE_OFFSETS + features
    l2_penalty = np.tile(
        np.where(np.arange(n_features) < _FEATURE_OFFSETS[-2], 0.01, 1.0),
        len(PII_KINDS),
    )

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = counts * (sigmoid(weights[columns].sum(axis=1)) - labels)
        return (
            np.bincount(
                columns.ravel(), np.repeat(errors, columns.shape[1]), len(weights)
            )
            + l2_penalty * weights
        )

    return minimize(gradient, np.zeros(len(l2_penalty))).reshape(
        len(PII_KINDS), n_features
    )
