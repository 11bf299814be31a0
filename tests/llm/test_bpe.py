"""Tests that chunked and unchunked BPE encoding produce the same token ids. All texts are synthetic."""

import random
import struct

import pytest

from leadflow.llm import bpe
from leadflow.llm.vocabulary import Encoder, Vocabulary
from tests.llm.corpus import make_docs_df, sort_rows, with_edge_case_rows
from tests.support.rows import evaluate

# U+0558 is a letter only in recent versions of Unicode.
PIECES = [
    "'s",
    "'ll",
    "  ",
    "\n\n",
    "word",
    " the",
    "42",
    *"'ls \n!\xe9\U0001f600\u0558",
]


@pytest.mark.parametrize(
    "chunk_chars, overlap", [(16, 16), (23, 9), (5, 1), (32_768, 256)]
)
def test_chunked_encoding_matches_reference(
    spark, vocabulary, whole_text_encoder, chunk_chars, overlap
):
    rng = random.Random(chunk_chars)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(1, 90))) for _ in range(150)]
    texts = ["".join(rng.choices(PIECES, k=3 * chunk_chars)), *texts]
    texts += [piece * chunk_chars * 3 + "x" for piece in ("a", " ", "'s", "\U0001f600")]
    texts += [
        "ab " * chunk_chars,
        ("ab " * chunk_chars)[: chunk_chars + overlap],
        "\xe9" * chunk_chars,
    ]
    rows = with_edge_case_rows(texts)

    encoded = bpe.encode(
        make_docs_df(spark, rows),
        vocabulary,
        chunk_chars,
        overlap,
        ["token_ids", "decoded", "packed_ids"],
    )
    result = encoded.withColumn(
        "decoded_later", bpe.decode("token_ids", vocabulary)
    ).collect()
    expected = [
        (doc_id, whole_text_encoder.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sort_rows(row[:3] for row in result) == sort_rows(expected)
    assert all(row.decoded_later == row.decoded for row in result)
    assert all(
        row.packed_ids == struct.pack(f"<{len(row.token_ids)}I", *row.token_ids)
        for row in result
    )


def test_decoding_returns_raw_bytes(spark, vocabulary):
    lead_byte_id = vocabulary.tokens.index(b"\xc3")
    id_lists = [[lead_byte_id], [], None, [lead_byte_id, None]]
    assert evaluate(
        spark, lambda ids: bpe.decode(ids, vocabulary), id_lists, "array<int>"
    ) == [b"\xc3", b"", None, None]


def test_very_long_whitespace_run_round_trips(vocabulary):
    text = "a" + "\n" * 1_200_000 + " b"
    assert (
        b"".join(
            vocabulary.tokens[token]
            for token in Encoder(vocabulary).encode(text).tolist()
        )
        == text.encode()
    )


def test_rejects_rank_file_with_gaps(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="without gaps"):
        Vocabulary.load(str(tmp_path / "ranks"))
