"""Tokenize batches of texts into lowercase words without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadflow.llm.batches import get_bytes_and_offsets, segment_sums


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. ``index[offsets[i]:offsets[i + 1]]`` holds the ``vocabulary`` indices of text ``i``."""

    vocabulary: pa.Array
    index: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase and split on whitespace, control characters, and ASCII, Latin-1 and CJK punctuation and symbols."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    data, text_offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(lowercased, "", " ")
    )
    boundaries = np.flatnonzero(np.diff(_is_word_byte(data), prepend=False))
    offsets = np.append(boundaries, len(data))
    words_and_separators = pa.LargeStringArray.from_buffers(
        len(boundaries), pa.py_buffer(offsets), pa.py_buffer(data)
    )
    words = words_and_separators.take(
        np.arange(0, len(boundaries), 2)
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(boundaries[::2], text_offsets),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    data, offsets = get_bytes_and_offsets(strings)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return mix64(
        segment_sums(mix64(((positions + 1) << 8 | data).view(np.uint64)), offsets)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    in_word = is_letter | ((data >= ord("0")) & (data <= ord("9"))) | (data >= 0x80)
    lead_positions = np.flatnonzero(data >= 0xC2)
    first = data[lead_positions]
    second = data[lead_positions + 1]
    # Treat the UTF-8 sequences for U+0080-U+00BF, U+2000-U+207F and U+3000-U+303F as separators.
    two_byte_starts = lead_positions[first == 0xC2]
    three_byte_starts = lead_positions[
        ((first == 0xE2) & (second <= 0x81)) | ((first == 0xE3) & (second == 0x80))
    ]
    in_word[two_byte_starts[:, None] + np.arange(2)] = False
    in_word[three_byte_starts[:, None] + np.arange(3)] = False
    return in_word
