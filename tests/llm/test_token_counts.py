"""Tests for token attribution against a character-level reference implementation. All texts are synthetic."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col

from leadflow.llm import token_counts
from leadflow.llm.arrays import running_sums
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_words,
    sort_rows,
    with_edge_case_rows,
)
from tests.support.rows import evaluate


def token_char_indices(encoder, text: str) -> list[list[int]]:
    byte_to_char_index = [
        index for index, char in enumerate(text) for _ in char.encode()
    ]
    byte_offsets = accumulate(
        map(len, encoder.decode_tokens_bytes(encoder.encode_ordinary(text))), initial=0
    )
    return [
        sorted(set(byte_to_char_index[start:end]))
        for start, end in pairwise(byte_offsets)
    ]


def token_overlap_fraction(
    token_chars: list[int], section_chars: set[int], rule: str
) -> float:
    attribution_chars = {
        "first": token_chars[:1],
        "last": token_chars[-1:],
        "proportional": token_chars,
    }[rule]
    return len(section_chars.intersection(attribution_chars)) / len(attribution_chars)


@pytest.mark.parametrize("rule", token_counts.ATTRIBUTION_RULES)
def test_custom_section_counts_match_reference(
    spark, vocabulary, whole_text_encoder, rule
):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS * 4 + [" ".join(random_words(rng, 9)) for _ in range(40)]
    bounds = [None, -3, 500, *range(40)]
    sections = [
        [("s", *rng.choices(bounds, k=2)) for _ in range(rng.randint(0, 4))]
        for _ in texts
    ]
    rows = [
        (doc_id, text, [*spans, None] if spans else None)
        for doc_id, (text, spans) in enumerate(zip(texts, sections))
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, parts array<struct<a string, b int, c int>>"
    )

    actual = sorted(
        token_counts.count_tokens(docs_df, vocabulary, col("parts"), rule).collect()
    )
    for row, text, spans in zip(actual, texts, sections, strict=True):
        tokens = token_char_indices(whole_text_encoder, text or "")
        covered = [
            set(range(start or 0, 500 if end is None else end))
            for _, start, end in spans
        ]
        assert row.n_tokens == len(tokens)
        assert row.n_unattributed == pytest.approx(
            sum(
                1 - token_overlap_fraction(token, set().union(*covered), rule)
                for token in tokens
            )
        )
        for section, section_chars in zip(row.sections, covered, strict=True):
            assert section.n_tokens == pytest.approx(
                sum(
                    token_overlap_fraction(token, section_chars, rule)
                    for token in tokens
                )
            )
            assert section.n_crossing == sum(
                0 < token_overlap_fraction(token, section_chars, "proportional") < 1
                for token in tokens
            )


def test_default_sections_count_each_token_once(spark, vocabulary, whole_text_encoder):
    rows = with_edge_case_rows(
        [
            "Hello there. More words\n\nLast line",
            "no end in sight " * 9000,
            "A line.\n" * 9000,
        ]
    )
    actual = token_counts.count_tokens(make_docs_df(spark, rows), vocabulary).collect()
    expected = [
        (doc_id, len(whole_text_encoder.encode_ordinary(text or "")))
        for doc_id, text in rows
    ]
    assert sort_rows(row[:2] for row in actual) == sort_rows(expected)
    assert all(
        sum(section.n_tokens for section in row.sections) == row.n_tokens
        for row in actual
    )
    first_doc = next(row for row in actual if row.doc_id == 0)
    assert first_doc.sections == [
        ("headline", 0, 13, 3, 1),
        ("paragraph", 13, 25, 4, 1),
        ("paragraph", 25, 34, 2, 0),
    ]


def test_running_sums(spark):
    arrays = [list(range(size)) for size in (*range(10), 16, 17, 1000)]
    assert evaluate(spark, running_sums, arrays, "array<int>") == [
        list(accumulate(values)) for values in arrays
    ]
