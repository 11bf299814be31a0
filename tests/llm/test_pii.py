"""Tests for PII span detection. All names, numbers, addresses and keys are synthetic."""

import random
import re

import numpy as np
import pytest

from leadflow.llm import pii
from leadflow.llm.pii_labelers import PII_KINDS, LABELERS
from tests.llm.corpus import make_docs_df, sort_rows, with_edge_case_rows

EXTRA_CASES = {
    "Dear Maria Quenby, welcome.": [("name", "Maria Quenby")],
    "Call my phone (212) 555-0147 today.": [("local_phone", "(212) 555-0147")],
    "Their SSN is 219-09-9999.": [("national_id", "219-09-9999")],
    "Pay to IBAN DE89 3704 0044 0532 0130 00 soon.": [
        ("bank_account", "DE89 3704 0044 0532 0130 00")
    ],
    "The patient was born 1984-03-07.": [("birth_date", "1984-03-07")],
    "Ship to 12 Quenby Street please.": [("street_address", "12 Quenby Street")],
    'token = "04dbe0ab91ab85687d33ee0af9ac"': [
        ("secret", "04dbe0ab91ab85687d33ee0af9ac")
    ],
    "See commit 04dbe0ab91ab85687d33ee0af9ac of 2020-01-31.": [],
    "Order 919-09-9999 left Northern Warehouse under the General Public License.": [],
}


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_regex_matches(text: str) -> list[tuple]:
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit(make_docs_df(spark, with_edge_case_rows(list(EXTRA_CASES) * 20)))


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = random.Random(8)
    fragments = [
        "a@b.c",
        "@",
        "_x",
        ".",
        ".",
        "1.2",
        "255",
        "0256",
        "007",
        " ",
        "-",
        "+",
        "+1 (",
    ]
    fragments += ["4111 1111", "42", "\U0001f600"]
    rows = with_edge_case_rows(
        ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)]
    )
    expected = [(doc_id, reference_regex_matches(text or "")) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == RULES.keys()
    actual = pii.find_pii_spans(make_docs_df(spark, rows), model).collect()
    assert sort_rows(
        (doc_id, [span[:3] for span in spans if span.by_rule])
        for doc_id, spans in actual
    ) == sort_rows(expected)


def test_classifier_detects_additional_pii_kinds_and_handles_long_inputs(spark, model):
    texts = [
        *EXTRA_CASES,
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "a@" + "b." * 50_000 + "c",
        "x@y.z " * 5000,
    ]
    doc_spans = [
        row.spans
        for row in sorted(
            pii.find_pii_spans(make_docs_df(spark, enumerate(texts)), model).collect()
        )
    ]
    pii_by_text = {
        text: [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in zip(EXTRA_CASES, doc_spans)
    }
    assert pii_by_text == EXTRA_CASES
    assert [len(spans) for spans in doc_spans[len(EXTRA_CASES) :]] == [0, 0, 0, 1, 5000]


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.85, 0.75, 0.6])
    true_labels = rng.random(40_000) < 0.3
    votes = 2 * (
        true_labels[:, None] == (rng.random((len(true_labels), 5)) < accuracies)
    )
    votes[rng.random(votes.shape) < 0.2] = 1
    patterns, counts = np.unique(
        np.pad(votes, [(0, 0), (1, 2)]), axis=0, return_counts=True
    )
    estimated = pii.fit_from_counts(
        np.zeros(len(counts), int), patterns, counts
    ).reliabilities()
    assert [estimated[PII_KINDS[0].name, name] for name in LABELERS] == pytest.approx(
        accuracies, abs=0.02
    )
