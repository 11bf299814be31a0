"""Tests license detection on notice wordings not seen in training. The surrounding text is synthetic."""

import random
import textwrap
from dataclasses import replace

import pytest

from leadflow.llm import license_templates, licenses
from tests.llm.corpus import make_docs_df, random_words, sort_rows, with_edge_case_rows

UNSEEN = {
    "# This project is released under the MIT license; see below.": "MIT",
    'LICENSED UNDER THE APACHE LICENSE, VERSION 2.0 (THE "LICENSE");': "Apache",
    "You may copy it under the GNU General Public License version 3 or later": "GPL",
    "The library is covered by the GNU Lesser General Public License, version 2.1": "LGPL",
    "The server is available under the GNU Affero General Public License": "AGPL",
    "Photo by a friend, licensed under CC BY-NC 2.0": "CC-BY-NC",
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0": "CC-BY-SA",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Copyright 2019 Made-Up Ltd. All Rights Reserved": "proprietary",
    "Released under the Quenby Source License.": "unknown",
    "The MIT team lost its license to fly the Apache helicopter.": "unknown",
    "Das ist mit der Zeit besser geworden.": "unknown",
}


def random_prose(rng: random.Random, n_lines: int, end: str = ".") -> str:
    stop_words = "the of and is this in mit by a to".split()
    return "\n".join(
        " ".join(rng.sample(random_words(rng, 20) + stop_words, 20)) + end
        for _ in range(n_lines)
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    texts = [
        f"{random_prose(rng, 2)}\n{notice}\n{random_prose(rng, 1)}" for notice in UNSEEN
    ]
    texts.append(
        f"Released under the MIT Licence.\n{random_prose(rng, 3000)} All rights reserved. {random_prose(rng, 1)}"
    )
    return make_docs_df(
        spark, with_edge_case_rows(texts + [random_prose(rng, 3) for _ in range(200)])
    )


@pytest.fixture(scope="module")
def model(docs):
    return licenses.fit(docs)


def test_classifies_unseen_notices_without_false_positives(docs, model):
    rows_by_id = {
        row.doc_id: row for row in licenses.scan_licenses(docs, model).collect()
    }
    assert rows_by_id.keys() == {row.doc_id for row in docs.collect()}
    assert {
        notice: rows_by_id[doc_id].family for doc_id, notice in enumerate(UNSEEN)
    } == UNSEEN
    assert (rows_by_id[0].paragraph, rows_by_id[len(UNSEEN)].families) == (
        2,
        ["MIT", "proprietary"],
    )
    negatives = [
        row[1:]
        for doc_id, row in rows_by_id.items()
        if doc_id is None or doc_id > len(UNSEEN)
    ]
    assert negatives == [("unknown", None, None, None, [], 0)] * len(negatives)


def families(spark, model: licenses.LicenseModel, texts) -> list[str]:
    return [
        row.family
        for row in sorted(
            licenses.scan_licenses(
                make_docs_df(spark, enumerate(texts)), model
            ).collect()
        )
    ]


def test_detects_notice_between_unpunctuated_lines(spark, model):
    rng = random.Random(2)
    texts = [
        "\n".join([random_prose(rng, 2, end=""), notice, random_prose(rng, 1, end="")])
        for notice in UNSEEN
    ]
    assert families(spark, model, texts) == list(UNSEEN.values())


@pytest.mark.parametrize("line_break", ["\n", "\r\n * "], ids=["plain", "comment"])
def test_line_wrapping_preserves_license_family(spark, model, line_break):
    longest_by_family = {
        family: max(notices, key=len)
        for family, notices in license_templates.templates().items()
    }
    wrapped = [
        line_break.join(textwrap.wrap(notice, 30))
        for notice in longest_by_family.values()
    ]
    assert families(spark, model, wrapped) == list(longest_by_family)


def test_first_grant_takes_precedence_over_reserved_rights_and_bundled_licenses(
    spark, model
):
    lines = [
        "# Copyright Made-Up Ltd",
        "# All rights reserved",
        "#",
        "# BSD License",
        "",
        "Bundles the GNU GPL.",
    ]
    result = licenses.scan_licenses(
        make_docs_df(spark, [(1, "\n".join(lines) + "\n" * 200_000)]), model
    ).first()
    assert (result.family, result.paragraph, result.families) == (
        "BSD",
        1,
        ["BSD", "GPL", "proprietary"],
    )


def test_keyword_prefilter_does_not_change_predictions(docs, model):
    def collect_predictions(license_model: licenses.LicenseModel) -> list[tuple]:
        return sort_rows(
            licenses.classify_paragraphs(docs, license_model)
            .drop("probability")
            .collect()
        )

    assert not {"the", "of", "and"} & model.cues
    assert collect_predictions(model) == collect_predictions(
        replace(model, cues=frozenset(model.weights))
    )


def test_prediction_below_min_template_similarity_is_unconfirmed(spark, model):
    result = licenses.scan_licenses(
        make_docs_df(spark, [(1, "gnu affero, general or not")]),
        model,
        min_similarity=0.9,
    ).first()
    assert (result.family, result.n_unconfirmed) == ("unknown", 1)
