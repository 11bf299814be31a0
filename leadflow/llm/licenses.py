"""License scanning with a trained paragraph classifier, using only built-in Spark functions.

Multinomial logistic regression on a paragraph's unigrams and bigrams predicts a license family or
``unknown``. Families are learned from notices augmented with noise and surrounding text, and ``unknown``
from hard negatives and corpus samples. A prediction is confirmed if the paragraph also has enough
n-gram overlap with one of that family's notices.

Most paragraphs skip scoring: the weights guarantee that common words alone cannot make a family outscore
``unknown``, so only paragraphs containing one of the remaining cue words are joined with the weights.
"""

from __future__ import annotations

import json
import random
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    element_at,
    exp,
    explode,
    from_json,
    get,
    left,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from leadflow.functions.evaluation import evaluate_once
from leadflow.llm import license_templates
from leadflow.llm.documents import DOCUMENT_KEY, select_keyed_texts, select_texts
from leadflow.llm.fitting import fit_temperature, fit_threshold, minimize, softmax
from leadflow.llm.license_templates import PROPRIETARY, UNKNOWN
from leadflow.session import materialize

# A paragraph ends at a line that ends a sentence, or at lines with no words, such as a bare comment marker.
# Other line breaks are treated as line wrapping, which nearly all license files and source headers use.
PARAGRAPH_BREAK = r"""\n(?:(?:[^\p{L}\p{N}\n]*+\n)++|(?<=[.!?]["')]?\r?\n))"""

_WORD_PATTERN = "[a-z0-9]+"
_VARIANTS_PER_FAMILY = 200
_BACKGROUND_CHARS = 1000


@dataclass(frozen=True)
class LicenseModel:
    """License classifier with calibrated n-gram weights for ``families``, the first of which is ``unknown``.

    A paragraph with none of the ``cues`` is always classified as unknown. ``templates`` holds the n-grams
    of each notice. Model size depends on the notices, not on the corpus.
    """

    families: tuple[str, ...]
    weights: Mapping[str, Sequence[float]]
    bias: Sequence[float]
    min_probability: float
    cues: frozenset[str]
    templates: Mapping[str, Sequence[Sequence[str]]]


def fit(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] | None = None,
    max_paragraphs: int = 3000,
    precision: float = 0.98,
    seed: int = 0,
) -> LicenseModel:
    """Train on ``notices`` by family (the built-in ones by default), with negatives sampled from ``docs``.

    Up to ``max_paragraphs`` corpus paragraphs serve as ``unknown`` examples, excluding those that
    resemble a notice. A fifth of all examples is held out to fit the temperature and the probability
    threshold above which family predictions reach ``precision``. ``docs`` may be empty.
    """
    notices = notices or license_templates.templates()
    templates = {
        family: [_extract_ngrams(_tokenize(notice)) for notice in group]
        for family, group in notices.items()
    }
    all_templates = [template for group in templates.values() for template in group]
    hard_negatives = [
        _extract_ngrams(_tokenize(text))
        for text in license_templates.build_hard_negatives()
    ]
    vocabulary = sorted(
        {ngram for ngrams in (*all_templates, *hard_negatives) for ngram in ngrams}
    )

    sampled = _sample_paragraphs(docs, max_paragraphs)
    corpus_features = _build_feature_matrix(map(_extract_ngrams, sampled), vocabulary)
    template_features = _build_feature_matrix(all_templates, vocabulary)
    similarities = (
        corpus_features @ template_features.T / template_features.sum(axis=1)
    ).max(axis=1)
    background = [
        words for words, similarity in zip(sampled, similarities) if similarity < 0.6
    ]

    examples, labels = _generate_training_examples(
        notices, background, random.Random(seed)
    )
    features = _build_feature_matrix(map(_extract_ngrams, examples), vocabulary)
    is_holdout = np.arange(len(labels)) % 5 == 0
    weights, bias = _train_softmax_regression(
        features[~is_holdout], labels[~is_holdout], len(notices) + 1
    )
    logits = features[is_holdout] @ weights + bias
    temperature = fit_temperature(logits, labels[is_holdout])
    probabilities = softmax(logits / temperature)
    has_family = logits.argmax(axis=1) > 0
    is_correct = logits.argmax(axis=1) == labels[is_holdout]
    return LicenseModel(
        (UNKNOWN, *notices),
        dict(zip(vocabulary, (weights / temperature).tolist())),
        (bias / temperature).tolist(),
        fit_threshold(
            probabilities.max(axis=1)[has_family], is_correct[has_family], precision
        ),
        _select_cue_words(
            vocabulary,
            weights,
            bias,
            Counter(word for words in background for word in set(words)),
        ),
        templates,
    )


def classify_paragraphs(
    docs: DataFrame,
    model: LicenseModel,
    min_similarity: float = 0.6,
    separator: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Return ``(doc_id, version, paragraph, family, probability, similarity, confirmed)`` where a family is predicted.

    Paragraphs are split on the ``separator`` regex and indexed from 0. ``similarity`` is the largest
    fraction of a notice's n-grams found in the paragraph, over the family's notices. Rows with the same
    ID and text count as one document. Ties go to the first class, so ``unknown`` takes precedence.
    """
    paragraph_key = [*DOCUMENT_KEY, "paragraph"]
    weights = _build_broadcast_table(
        docs.sparkSession, model.weights, "gram", "weights", "array<double>"
    )
    templates = _build_broadcast_table(
        docs.sparkSession,
        model.templates,
        "family",
        "templates",
        "array<array<string>>",
    )

    paragraphs = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, posexplode(split("text", separator)).alias("paragraph", "text")
    )
    tokenized = paragraphs.select(
        *paragraph_key,
        evaluate_once(regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)).alias(
            "words"
        ),
    )
    cues = ", ".join(map(repr, ["", *sorted(model.cues)]))
    candidates = tokenized.filter(f"exists(words, word -> word IN ({cues}))")
    ngrams = candidates.select(*paragraph_key, explode(_ngram_column()).alias("gram"))
    known_ngrams = (
        ngrams.join(weights, "gram", "left_semi").repartition(*paragraph_key).distinct()
    )
    logits = array(
        *(F.sum(col("weights")[i]) + bias for i, bias in enumerate(model.bias))
    )
    weighted = known_ngrams.join(weights, "gram")
    scored = weighted.groupBy(*paragraph_key).agg(
        logits.alias("logits"), collect_list("gram").alias("grams")
    )

    max_logit = array_max("logits")
    predictions = scored.withColumns(
        {
            "family": element_at(
                lit(list(model.families)),
                array_position("logits", max_logit).cast("int"),
            ),
            "probability": 1
            / aggregate(
                "logits", lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
            ),
        }
    ).filter((col("family") != UNKNOWN) & (col("probability") > model.min_probability))
    similarities = transform(
        "templates",
        lambda template: size(array_intersect(template, "grams")) / size(template),
    )
    with_similarity = predictions.join(templates, "family").withColumn(
        "similarity", array_max(similarities)
    )
    confirmed = (col("similarity") >= min_similarity).alias("confirmed")
    return with_similarity.select(
        *paragraph_key, "family", "probability", "similarity", confirmed
    )


def scan_licenses(docs: DataFrame, model: LicenseModel, **options) -> DataFrame:
    """Return ``(doc_id, family, probability, similarity, paragraph, families, n_unconfirmed)`` for each ID.

    ``family`` comes from the first confirmed paragraph, since a text states its own license before those
    it cites or bundles. ``proprietary`` has the lowest priority because open licenses often begin with "All
    rights reserved". If no paragraph is confirmed, as with null or empty text, ``family`` is ``unknown`` and
    the next three columns are null. ``families`` lists all confirmed families. Rows with the same ID are
    aggregated into one result, with ties on paragraph position broken by highest similarity.
    ``options`` are passed to ``classify_paragraphs``.
    """
    predictions = classify_paragraphs(docs, model, **options).unionByName(
        docs.select("doc_id"), allowMissingColumns=True
    )
    is_open_license = (col("family") != PROPRIETARY).alias("grants")
    position_priority = (-col("paragraph")).alias("earliness")
    rank = struct(
        is_open_license,
        position_priority,
        "similarity",
        "probability",
        "paragraph",
        "family",
    )
    aggregated = predictions.groupBy("doc_id").agg(
        F.max(when(col("confirmed"), rank)).alias("best"),
        sort_array(collect_set(when(col("confirmed"), col("family")))).alias(
            "families"
        ),
        count_if(~col("confirmed")).alias("n_unconfirmed"),
    )
    family = coalesce("best.family", lit(UNKNOWN)).alias("family")
    match_cols = ["best.probability", "best.similarity", "best.paragraph"]
    return aggregated.select("doc_id", family, *match_cols, "families", "n_unconfirmed")


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.lower())


def _extract_ngrams(words: list[str]) -> list[str]:
    return sorted({*words, *map(" ".join, pairwise(words))})


def _ngram_column() -> Column:
    bigrams = transform(
        "words", lambda word, i: concat_ws(" ", word, get("words", i + 1))
    )
    return array_union("words", bigrams)


def _build_broadcast_table(
    spark: SparkSession, entries: Mapping, key_col: str, value_col: str, value_type: str
) -> DataFrame:
    """Build a broadcast lookup table, materialized so that downstream plans do not embed it as a literal."""
    rows = explode(
        from_json(lit(json.dumps(entries)), f"map<string, {value_type}>")
    ).alias(key_col, value_col)
    return broadcast(materialize(spark.range(1, numPartitions=1).select(rows)))


def _sample_paragraphs(docs: DataFrame, limit: int) -> list[list[str]]:
    """Return one tokenized paragraph from each of up to ``limit`` documents, sampling both by hash."""
    fraction = min(1.0, 1.2 * limit / max(docs.count(), 1))
    sampled_docs = select_texts(docs).filter(
        pmod(xxhash64("doc_id"), lit(1 << 53)) < fraction * (1 << 53)
    )
    lines = split("text", "\n+")
    paragraph = left(
        get(lines, pmod(F.hash("doc_id"), size(lines))), lit(_BACKGROUND_CHARS)
    )
    sample = (
        sampled_docs.select(paragraph.alias("text"))
        .distinct()
        .orderBy(xxhash64("text"))
        .limit(limit)
    )
    return [_tokenize(row.text) for row in sample.collect()]


def _generate_training_examples(
    notices: Mapping[str, Sequence[str]],
    background: list[list[str]],
    rng: random.Random,
) -> tuple[list[list[str]], np.ndarray]:
    """Return token lists and labels. Notices get random word masking, and half are inserted into background text."""

    def augment(text: str) -> list[str]:
        words = [word if rng.random() > 0.03 else "?" for word in _tokenize(text)]
        context = rng.choice(background) if background and rng.random() < 0.5 else []
        insert_at = rng.randint(0, len(context))
        return [*context[:insert_at], *words, *context[insert_at:]]

    examples = [(words, 0) for words in (*background, *[[]] * _VARIANTS_PER_FAMILY)]
    for label, group in enumerate(
        [license_templates.build_hard_negatives(), *notices.values()]
    ):
        n_examples = max(len(group), _VARIANTS_PER_FAMILY) * (1 if label else 4)
        examples += [(augment(group[i % len(group)]), label) for i in range(n_examples)]
    rng.shuffle(examples)
    return [words for words, _ in examples], np.array([label for _, label in examples])


def _build_feature_matrix(ngram_lists, vocabulary: list[str]) -> np.ndarray:
    """Build a binary matrix with one row per n-gram list and one column per ``vocabulary`` entry."""
    vocab_index = {ngram: i for i, ngram in enumerate(vocabulary)}
    feature_indices = [
        [vocab_index[ngram] for ngram in vocab_index.keys() & ngrams]
        for ngrams in ngram_lists
    ]
    matrix = np.zeros((len(feature_indices), len(vocabulary)), np.float32)
    for row, columns in zip(matrix, feature_indices):
        row[columns] = 1
    return matrix


def _train_softmax_regression(
    features: np.ndarray, labels: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit softmax regression weights and bias with light L2 regularization. The first class's logit is fixed at 0."""
    targets = np.eye(n_classes, dtype=np.float32)[labels]

    def gradient(params: np.ndarray) -> np.ndarray:
        errors = softmax(features @ params[1:] + params[0]) - targets
        errors[:, 0] = 0
        return np.vstack([errors.sum(axis=0), features.T @ errors + 0.3 * params[1:]])

    params = minimize(
        gradient, np.zeros((features.shape[1] + 1, n_classes), np.float32), steps=150
    ).astype(float)
    return params[1:], params[0]


def _select_cue_words(
    vocabulary: list[str], weights: np.ndarray, bias: np.ndarray, doc_freq: Counter
) -> frozenset[str]:
    """Return the cue words, at least one of which a paragraph must contain to be assigned a family.

    Words are greedily excluded in descending corpus frequency, as long as all n-grams made only of
    excluded words cannot together raise any family's logit to that of ``unknown``.
    """
    gains = np.maximum(weights[:, 1:] - weights[:, :1], 0)
    margin = bias[0] - bias[1:]
    ngram_tokens = [set(ngram.split()) for ngram in vocabulary]
    words = set().union(*ngram_tokens)
    stop_words = set()
    for word in sorted(
        words & doc_freq.keys(), key=lambda token: (-doc_freq[token], token)
    ):
        candidate_stop_words = stop_words | {word}
        if (
            gains[[tokens <= candidate_stop_words for tokens in ngram_tokens]].sum(
                axis=0
            )
            < margin
        ).all():
            stop_words = candidate_stop_words
    return frozenset(words - stop_words)
