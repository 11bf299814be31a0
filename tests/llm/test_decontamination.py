"""Tests benchmark decontamination against a brute-force sliding-window reference. All texts are synthetic."""

import random
import re

import pytest

from leadflow.llm import decontamination
from tests.llm.corpus import make_docs_df, random_words, sort_rows, with_edge_case_rows

ITEM = "one two three four five six seven eight nine ten eleven twelve"


def build_benchmark_index(spark, items, **options):
    return decontamination.index_benchmark(
        spark.createDataFrame(items, "item_id long, text string"), **options
    )


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def reference_sliding_window_matches(text: str, items: list[tuple]) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        ngram_size = min(10, len(item_words))
        ngrams = {
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(matched_ids, key=lambda item_id: (item_id is not None, item_id)),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_contamination_matches_sliding_window_reference(spark, max_broadcast_bytes):
    rng = random.Random(9)
    items = [
        (10, ITEM),
        (9, ITEM[4:] + " more"),
        (9, "\xc9t\xe9"),
        (None, "ba ke"),
        (3, "li li li"),
    ]
    items += [(4, "?"), (5, None)]
    texts = [
        ITEM,
        ITEM.upper().replace(" ", "_-"),
        ITEM.replace("six", "6"),
        "\xe9t\xe9 \xc9T\xe9",
        "li " * 7,
        "x ba",
    ]
    texts += [" ".join(random_words(rng, 60, "ba ke li")) for _ in range(30)]
    texts.append(" ".join([*random_words(rng, 30_000), ITEM]))
    rows = with_edge_case_rows(texts)

    benchmark = build_benchmark_index(
        spark, items * 2, max_broadcast_bytes=max_broadcast_bytes
    )
    result = decontamination.find_contamination(
        make_docs_df(spark, rows), benchmark
    ).collect()
    hits = [
        [position for span in row.spans for position in range(*span)] for row in result
    ]
    expected = [
        (doc_id, *reference_sliding_window_matches(text, items))
        for doc_id, text in set(rows)
    ]
    assert sort_rows(
        (row.doc_id, row.n_words, doc_hits, row.item_ids)
        for row, doc_hits in zip(result, hits)
    ) == sort_rows(expected)
    assert [row.n_hit for row in result] == list(map(len, hits))


def test_removes_contaminated_spans_or_documents(spark):
    rows = [
        (1, f"(Keep this. {ITEM}! And this)"),
        (2, ITEM),
        (2, "Clean."),
        (3, None),
        (None, f"- {ITEM}, end {ITEM}"),
    ]
    docs = make_docs_df(spark, rows + rows[:1])
    benchmark = build_benchmark_index(spark, [(1, ITEM)])
    cleaned = decontamination.remove_contaminated_spans(docs, benchmark)
    expected = [(1, "(Keep this. And this)")] * 2 + [
        (2, ""),
        (2, "Clean."),
        (3, None),
        (None, "- end "),
    ]
    assert cleaned.columns == docs.columns and sort_rows(
        row[:2] for row in cleaned.collect()
    ) == sort_rows(expected)
    filtered = decontamination.drop_contaminated(docs, benchmark, max_share=0.8)
    assert filtered.columns == docs.columns and sorted(
        row.doc_id for row in filtered.collect()
    ) == [1, 1, 2, 3]


def test_empty_benchmark_has_no_matches(spark):
    result = decontamination.find_contamination(
        make_docs_df(spark, [(1, ITEM)]), build_benchmark_index(spark, [])
    )
    assert result.select("n_words", "n_hit", "item_ids").collect() == [(12, 0, [])]
