"""Tests language identification on held-out texts and rejection of unknown languages, using synthetic languages."""

import random
from statistics import fmean

import pytest

from leadflow.llm import language_id
from tests.llm.corpus import make_docs_df, random_words, sort_rows, with_edge_case_rows

SYLLABLES = {
    "aa": "ba ke li mo nu ra",
    "bb": "ba ke sch ung te ri",
    "cc": "mo nu \xe9au oi li que",
    "rare": "zy xo ba qi",
}


def examples(seed: int, n_docs: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [60, 20, 20, 1], k=n_docs)
    return [
        (doc_id, " ".join(random_words(rng, rng.randint(5, 90), SYLLABLES[lang])), lang)
        for doc_id, lang in enumerate(languages)
    ]


def fit_model(spark, rows, **settings):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return language_id.fit(docs, language_id.TrainingConfig(**settings))


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(None, "ba ke", "aa"), (1, None, "aa"), (2, "ba", None)]
    return fit_model(spark, examples(1, 3000) + edge_case_rows, max_documents=1600)


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    held_out = examples(2, 800)
    result = sorted(
        language_id.identify_language(
            make_docs_df(spark, [row[:2] for row in held_out]), model
        ).collect()
    )
    is_correct = [row.likeliest == lang for row, (_, _, lang) in zip(result, held_out)]
    assert fmean(is_correct) > 0.98 and {row.lang for row in result} >= SYLLABLES.keys()
    assert fmean(row.score for row in result) == pytest.approx(
        fmean(is_correct), abs=0.03
    )
    assert fmean(row.rejected for row in result) < 0.05


def test_rejection_rate_stays_low_with_noisy_labels(spark):
    noisy = [
        (doc_id, text, lang if doc_id % 12 else "cc")
        for doc_id, text, lang in examples(1, 2000)
    ]
    result = language_id.identify_language(
        make_docs_df(spark, [row[:2] for row in examples(2, 300)]),
        fit_model(spark, noisy),
    )
    assert fmean(row.rejected for row in result.collect()) < 0.1


def test_rejects_unknown_languages(spark, model):
    texts = [
        "\u042d\u0442\u043e \u0442\u0435\u043a\u0441\u0442",
        "What would they think of this weird way",
    ]
    result = language_id.identify_language(
        make_docs_df(spark, enumerate(texts)), model
    ).collect()
    assert all(
        row.lang == "und" and row.rejected and row.likeliest in SYLLABLES
        for row in result
    )


def test_scores_full_text_and_returns_undetermined_without_letters(spark, model):
    rng = random.Random(3)
    words = random_words(rng, 3000, SYLLABLES["aa"]) + random_words(
        rng, 200_000, SYLLABLES["bb"]
    )
    rows = [*with_edge_case_rows([" ".join(words)]), (500, "12 34"), (501, "\xaa")]
    result = language_id.identify_language(make_docs_df(spark, rows), model).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert sort_rows(
        (row.doc_id, row.likeliest == "und") for row in result
    ) == sort_rows(expected)
    assert all(0 <= row.score <= 1 for row in result) and [
        row.lang for row in result if row.doc_id == 0
    ] == ["bb", "bb"]


@pytest.mark.parametrize("rows, answer", [([], "und"), ([(1, "ba ke", "aa")], "aa")])
def test_fit_handles_empty_or_single_row_training_set(spark, rows, answer):
    assert (
        language_id.identify_language(
            make_docs_df(spark, [(1, "ba")]), fit_model(spark, rows)
        )
        .first()
        .likeliest
        == answer
    )
