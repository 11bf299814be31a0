"""Language identification with averaged subword embeddings, based on Joulin et al., "Bag of Tricks" (2017).

The character n-grams of a text's words are hashed into a table of embeddings, which are averaged and
fed to a linear softmax. Training runs stochastic gradient descent in NumPy on a bounded sample. Part of
the sample is held out to calibrate the probabilities and two rejection thresholds: minimum confidence
and minimum n-gram coverage. Low coverage suggests a language or script not seen in training.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    greatest,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from leadflow.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    find_run_starts,
    segment_sums,
    slice_by_bytes,
)
from leadflow.llm.documents import clean_text
from leadflow.llm.fitting import (
    sample_balanced,
    fit_temperature,
    fit_threshold,
    softmax,
)
from leadflow.llm.words import mix64, split_words

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_CALIBRATION_FRACTION = 0.15
_BATCH_ROWS = 16
_MIN_STEPS = 600


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, training and calibration settings.

    The sample has at most ``max_documents`` documents, balanced by language. Each contributes one passage
    from anywhere in its text, with a length in the ``passage_chars`` range, so that training and
    calibration also cover short texts. At most a fraction ``false_rejections`` of held-out passages is
    rejected for low coverage. The confidence threshold targets ``precision``, but is capped to reject at
    most a fraction ``max_doubts`` of correct predictions. Passages quoted in another language can make
    the target precision unattainable.
    """

    max_documents: int = 20_000
    passage_chars: tuple[int, int] = (20, 500)
    buckets: int = 1 << 18
    dimensions: int = 16
    epochs: int = 3
    learning_rate: float = 0.3
    precision: float = 0.99
    max_doubts: float = 0.02
    false_rejections: float = 0.002
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``embeddings`` has one column per hash bucket; ``seen`` marks buckets seen in training."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    seen: np.ndarray
    temperature: float = 1.0
    min_score: float = 0.0
    min_coverage: float = 0.0

    def logits_and_coverage(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language logits and the fraction of its n-grams seen in training."""
        chunk_sums = [np.zeros((len(self.embeddings) + 2, 0))]
        for chunk in slice_by_bytes(texts):
            words = split_words(texts[chunk])
            buckets, offsets = _hash_subwords(words.vocabulary, len(self.seen))
            tables = (*self.embeddings, self.seen.astype(np.float32))
            word_sums = [
                *(segment_sums(table[buckets], offsets) for table in tables),
                np.diff(offsets),
            ]
            chunk_sums.append(
                np.stack(
                    [
                        segment_sums(values[words.index], words.offsets)
                        for values in word_sums
                    ]
                )
            )
        totals = np.concatenate(chunk_sums, axis=1)
        means = totals[:-1] / np.maximum(totals[-1], 1)
        return means[:-1].T @ self.output, means[-1]


def fit(docs: DataFrame, config: TrainingConfig = TrainingConfig()) -> LanguageModel:
    """Train a language classifier on ``(doc_id, text, lang)``. The ID is only used for sampling.

    Rows with no language or no letters are ignored. If no rows remain, the model predicts ``und``.
    """
    cleaned = docs.select("doc_id", clean_text(docs).alias("text"), "lang")
    excerpts = cleaned.withColumn("text", _sample_passage(*config.passage_chars))
    sample = sample_balanced(excerpts, "lang", config.max_documents).filter(
        _has_letter(col("text"))
    )
    table = (
        sample.select("text", "lang")
        .distinct()
        .toArrow()
        .sort_by([("text", "ascending"), ("lang", "ascending")])
    )
    rng = np.random.default_rng(config.seed)
    table = table.take(rng.permutation(len(table)))
    languages, labels = np.unique(table["lang"].to_numpy(), return_inverse=True)
    passages = table["text"].combine_chunks()

    is_holdout = rng.random(len(labels)) < _CALIBRATION_FRACTION
    is_holdout[np.unique(labels, return_index=True)[1]] = False
    class_names = tuple(languages) or (UNDETERMINED,)
    model = _train_adagrad(
        class_names, passages.filter(~is_holdout), labels[~is_holdout], config, rng
    )
    return _calibrate(model, passages.filter(is_holdout), labels[is_holdout], config)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang, likeliest, score, rejected)`` for every row, including duplicates, without a shuffle.

    ``score`` is the calibrated probability of the ``likeliest`` language, with ties broken
    alphabetically. ``lang`` is that language, or ``und`` if the prediction is ``rejected``.
    A text that is null or has no letters gets ``und`` in both columns and a score of 0.
    """

    @arrow_udf("likeliest string, score double, rejected boolean")
    def predict(batch: pa.Array) -> pa.Array:
        logits, coverage = model.logits_and_coverage(batch)
        scores = softmax(logits / model.temperature).max(axis=1)
        columns = {
            "likeliest": pa.array(model.languages).take(logits.argmax(axis=1)),
            "score": scores,
            "rejected": (scores <= model.min_score) | (coverage < model.min_coverage),
        }
        return pa.record_batch(columns).to_struct_array()

    fallback = expr(
        f"struct('{UNDETERMINED}' AS likeliest, 0D AS score, true AS rejected)"
    )
    can_predict = _has_letter(clean_text(docs)) & lit(bool(model.seen.any()))
    predictions = docs.select(
        "doc_id",
        when(can_predict, predict(clean_text(docs))).otherwise(fallback).alias("guess"),
    )
    lang = when(col("guess.rejected"), UNDETERMINED).otherwise(col("guess.likeliest"))
    return predictions.select("doc_id", lang.alias("lang"), "guess.*")


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_passage(min_chars: int, max_chars: int) -> Column:
    """Select a substring of ``text`` with a hash-derived offset and length, so duplicates yield the same passage."""
    length = min_chars + pmod(F.hash("text"), lit(max_chars - min_chars + 1))
    start = pmod(xxhash64("text"), greatest(F.length("text") - length + 1, lit(1)))
    return substring("text", start.cast("int") + 1, length)


def _hash_subwords(words: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of each ``<word>`` and return the bucket indices and per-word offsets."""
    delimited = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    joined = pc.binary_join(
        to_list_array(delimited, np.array([0, len(delimited)])), ""
    )[0].as_py()
    code_points = np.frombuffer(
        (joined + " " * _MAX_SUBWORD_LENGTH).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    offsets = sizes_to_offsets(pc.utf8_length(delimited).to_numpy())
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(joined))

    hashes = np.zeros(len(joined), np.uint64)
    buckets_by_length = []
    for step in range(_MAX_SUBWORD_LENGTH):
        hashes = mix64(hashes + code_points[step : step + len(joined)])
        buckets_by_length.append((hashes % np.uint64(n_buckets)).view(np.int64))
    within_word = remaining_chars[:, None] > np.arange(_MAX_SUBWORD_LENGTH)
    return (
        np.stack(buckets_by_length, axis=1)[within_word],
        sizes_to_offsets(np.minimum(remaining_chars, _MAX_SUBWORD_LENGTH))[offsets],
    )


def _build_ngram_bags(
    texts: pa.Array, n_buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct n-gram buckets and their relative frequencies."""
    bags = []
    for chunk in slice_by_bytes(texts, 1 << 17):
        words = split_words(texts[chunk])
        vocab_buckets, offsets = _hash_subwords(words.vocabulary, n_buckets)
        token_buckets = (
            to_list_array(vocab_buckets, offsets).take(words.index).flatten().to_numpy()
        )
        for ngrams in np.split(
            token_buckets,
            sizes_to_offsets(np.diff(offsets)[words.index])[words.offsets[1:-1]],
        ):
            ngrams = np.sort(ngrams)
            run_starts = find_run_starts(ngrams)
            frequencies = np.diff(np.append(run_starts, len(ngrams))) / max(
                len(ngrams), 1
            )
            bags.append(
                (ngrams[run_starts].astype(np.int32), frequencies.astype(np.float32))
            )
    return bags


def _train_adagrad(
    languages: tuple[str, ...],
    texts: pa.Array,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> LanguageModel:
    """Minimize cross-entropy on random mini-batches, decaying the learning rate linearly to zero.

    AdaGrad scales each weight row's updates by its past gradients, so rare n-grams are learned as fast
    as common ones and highly repetitive passages cannot destabilize the weights.
    """
    bags = _build_ngram_bags(texts, config.buckets)
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    output = rng.normal(size=(config.dimensions, len(languages))).astype(np.float32)
    seen = np.zeros(config.buckets, bool)
    for buckets, _ in bags:
        seen[buckets] = True

    embedding_accumulator = np.full(len(embeddings), 1e-3)
    output_accumulator = np.ones(len(output))
    steps = max(_MIN_STEPS, config.epochs * len(bags) // _BATCH_ROWS) if bags else 0
    for step in range(steps):
        batch = rng.integers(len(bags), size=_BATCH_ROWS)
        buckets, frequencies = zip(*(bags[row] for row in batch))
        active_buckets, columns = np.unique(
            np.concatenate(buckets), return_inverse=True
        )
        features = np.zeros((_BATCH_ROWS, len(active_buckets)), np.float32)
        features[
            offsets_to_segment_ids(sizes_to_offsets([len(bag) for bag in buckets])),
            columns,
        ] = np.concatenate(frequencies)

        hidden = features @ embeddings[active_buckets]
        errors = softmax(hidden @ output)
        errors[np.arange(_BATCH_ROWS), labels[batch]] -= 1
        learning_rate = config.learning_rate * (1 - step / steps)
        _apply_adagrad_step(
            embeddings,
            embedding_accumulator,
            active_buckets,
            features.T @ (errors @ output.T),
            learning_rate,
        )
        _apply_adagrad_step(
            output, output_accumulator, slice(None), hidden.T @ errors, learning_rate
        )
    return LanguageModel(languages, np.ascontiguousarray(embeddings.T), output, seen)


def _apply_adagrad_step(
    weights: np.ndarray,
    accumulator: np.ndarray,
    rows: np.ndarray | slice,
    grad: np.ndarray,
    learning_rate: float,
) -> None:
    accumulator[rows] += np.square(grad).mean(axis=1)
    weights[rows] -= learning_rate * grad / np.sqrt(accumulator[rows])[:, None]


def _calibrate(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> LanguageModel:
    if not len(labels):
        return model
    logits, coverage = model.logits_and_coverage(texts)
    temperature = fit_temperature(logits, labels)
    scores = softmax(logits / temperature).max(axis=1)
    is_correct = logits.argmax(axis=1) == labels
    max_threshold = (
        np.quantile(scores[is_correct], config.max_doubts) if is_correct.any() else 1.0
    )
    return replace(
        model,
        temperature=temperature,
        min_score=min(
            fit_threshold(scores, is_correct, config.precision), float(max_threshold)
        ),
        min_coverage=float(
            np.quantile(coverage, config.false_rejections, method="lower")
        ),
    )
