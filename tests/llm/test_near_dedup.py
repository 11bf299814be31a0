"""Tests near-duplicate clusters against a brute-force pairwise comparison. All texts are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from leadflow.llm import near_dedup
from leadflow.llm.batches import pack_segments
from leadflow.llm.weighted_minhash import WeightedMinHashSampler
from leadflow.llm.words import split_words
from tests.llm.corpus import make_docs_df, random_words, sort_rows, with_edge_case_rows


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\x00-/:-`{-\xbf\u2000-\u207f\u3000-\u303f]+", text.lower())


def brute_force_clusters(texts: set[str]) -> dict[str, set[str]]:
    counts = {}
    for text in texts:
        words = words_of(text)
        counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )
    doc_freqs = Counter(
        shingle for term_freqs in counts.values() for shingle in term_freqs
    )
    idf = {
        shingle: (1 + math.log((1 + len(texts)) / (1 + doc_freq))) ** 0.5
        for shingle, doc_freq in doc_freqs.items()
    }
    weights = {
        text: {s: (1 + math.log(tf)) * idf[s] for s, tf in term_freqs.items()}
        for text, term_freqs in counts.items()
    }
    totals = {text: sum(doc_weights.values()) for text, doc_weights in weights.items()}

    clusters = {text: {text} for text in texts}
    for a, b in combinations(texts, 2):
        overlap = sum(
            min(weights[a][s], weights[b][s])
            for s in weights[a].keys() & weights[b].keys()
        )
        if overlap and overlap >= 0.8 * (totals[a] + totals[b] - overlap):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return clusters


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 1)
        )
    return words


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    hot_doc, prefix, chain, long_doc = (
        random_words(rng, size) for size in (120, 60, 150, 20_000)
    )
    texts = [apply_random_edits(rng, hot_doc, rng.randint(0, 6)) for _ in range(90)]
    texts += [chain := apply_random_edits(rng, chain, 3) for _ in range(25)]
    texts += [prefix + random_words(rng, rng.randint(1, 40)) for _ in range(40)]
    texts += [
        apply_random_edits(rng, base, n_edits)
        for base in [random_words(rng, 90) for _ in range(15)]
        for n_edits in (0, 1, 3)
    ]
    for base in [random_words(rng, 100) for _ in range(8)]:
        # The last text is similar only to the lower-weight base text, which is not necessarily its pivot.
        extended = base + random_words(rng, 12)
        texts += [
            base,
            extended,
            [*extended, "!"],
            [*extended, "?"],
            base + random_words(rng, 16),
        ]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 50),
        long_doc[:10_000] + random_words(rng, 10_000),
        ["la"] * 50,
        ["la"] * 70,
    ]
    return with_edge_case_rows(
        [
            *map(" ".join, texts),
            " | ".join(hot_doc).upper(),
            "Two words",
            "two, WORDS!",
            "?!",
        ]
    )


@pytest.mark.parametrize(
    "portions",
    [{}, {"shard_bytes": 9000, "tile_shingles": 2500}],
    ids=["usual", "tiny"],
)
def test_clusters_match_brute_force_reference(spark, rows, portions):
    documents = {(doc_id, text or "") for doc_id, text in rows}
    clusters = brute_force_clusters({text for _, text in documents})
    expected = []
    for doc_id, text in documents:
        member_ids = [
            other_id
            for other_id, other_text in documents
            if other_text in clusters[text]
        ]
        expected.append(
            (doc_id, min(member_ids, key=lambda x: (x is None, x)), len(member_ids))
        )

    result = near_dedup.find_near_duplicates(
        make_docs_df(spark, rows), near_dedup.NearDedupConfig(**portions)
    ).collect()
    assert sort_rows(
        (row.doc_id, row.keep_id, row.group_size) for row in result
    ) == sort_rows(expected)
    assert (
        sum(row.kept for row in result)
        == len(set(map(frozenset, clusters.values())))
        < len(documents) - 60
    )


@pytest.mark.parametrize("size", [3, 40, 1500])
def test_minhash_collision_rate_matches_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    weights_a, weights_b = rng.gamma(1, 3, (2, size)) + 0.01
    sampler = WeightedMinHashSampler(1500, seed=1)
    elements = np.arange(size)
    collision_rate = np.mean(
        sampler.sample(elements, weights_a)
        == sampler.sample(elements[::-1].copy(), weights_b[::-1])
    )
    assert collision_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.04,
    )


def test_band_collision_rate_matches_similarity_for_very_long_texts():
    # Two texts of 500,000 unit-weight shingles, each with distinct edits. Each LSH band holds one sample here.
    n_total, n_shared = 500_000, 444_445
    offsets = np.arange(3) * n_shared
    vectors = {
        "digest": [hashlib.sha256(text).digest() for text in (b"first", b"second")],
        "total": [float(n_total)] * 2,
        "shared": [float(n_shared)] * 2,
        "shingles": pack_segments(np.tile(np.arange(n_shared), 2), offsets),
        "weights": pack_segments(np.ones(2 * n_shared, np.float32), offsets),
    }
    band_hasher = near_dedup._BandHasher(
        near_dedup.NearDedupConfig(bands=400, samples_per_band=1)
    )
    bands_a, bands_b = np.array(band_hasher(pa.table(vectors)).to_pylist())
    assert np.mean(bands_a == bands_b) == pytest.approx(
        n_shared / (2 * n_total - n_shared), abs=0.06
    )


def test_split_words_matches_regex_reference():
    rng = random.Random(2)
    alphabet = "aB9 _\n\xe9\xc9\xab\xa0\u2014\u3002\u4f60\U0001f600"
    texts = ["".join(rng.choices(alphabet, k=size % 12)) for size in range(500)]
    words = split_words(pa.array(["skipped", *texts])[1:])
    tokens = words.vocabulary.take(words.index).to_pylist()
    assert [
        tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, texts))
