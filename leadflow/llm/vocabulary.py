"""A byte-level BPE vocabulary: tokens ordered by rank, and the regex that splits text into pre-tokens."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import regex
import tiktoken

# Split pattern and rank file name of the public 50k byte-level vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
_LONG_WHITESPACE_RUN = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """``tokens[i]`` holds the bytes of token ID ``i``. Lower IDs merge first; there are no special tokens."""

    tokens: tuple[bytes, ...] = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file of ``<base64 token> <rank>`` lines, by default from the ``TOKENIZER_DIR`` directory.

        The file is only needed on the driver; the tokens are serialized with the tasks.
        """
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        entries = sorted(
            (int(rank), token)
            for token, rank in map(bytes.split, file.read_bytes().splitlines())
        )
        if [rank for rank, _ in entries] != list(range(len(entries))):
            raise ValueError(f"the ranks in {file} must count from 0 without gaps")
        return cls(tuple(base64.b64decode(token) for _, token in entries), pattern)


class Encoder:
    """Applies BPE merges within each pre-token. Construction is expensive, so reuse one instance per task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._pattern = vocabulary.pattern
        self._ranks = dict(zip(vocabulary.tokens, range(len(vocabulary.tokens))))
        self._splitting = self._encoding(vocabulary.pattern)

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` as an array of int32 token IDs."""
        if len(text) > _LONG_WHITESPACE_RUN and regex.search(
            rf"(?<!\s)\s{{{_LONG_WHITESPACE_RUN}}}", text
        ):
            merge = self._encoding(r"(?s).+").encode_ordinary
            return np.array(
                [
                    token
                    for piece in regex.findall(self._pattern, text)
                    for token in merge(piece)
                ],
                np.int32,
            )
        return self._splitting.encode_to_numpy(text, disallowed_special=()).view(
            np.int32
        )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )
