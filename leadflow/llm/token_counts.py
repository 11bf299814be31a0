"""Per-section token counts, computed from a single encoding of each document.

Tokens can cross section boundaries, so encoding each section separately would count tokens that no
model ever sees. Instead, each token is mapped to its character span, and those spans are joined
with the section spans. Tokens are in text order, so the interval join is a binary search within
the task that holds the document, and no tokens are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    get,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from leadflow.functions.evaluation import bind
from leadflow.llm.arrays import running_sums
from leadflow.llm.batches import (
    get_bytes_and_offsets,
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    extend_schema,
    segment_sums,
    slice_by_bytes,
)
from leadflow.llm.documents import clean_text
from leadflow.llm.vocabulary import Encoder, Vocabulary

ATTRIBUTION_RULES = ("first", "last", "proportional")

_COUNTS_SCHEMA = (
    "n_tokens bigint, n_unattributed double,"
    " sections array<struct<field string, start bigint, end bigint, n_tokens double, n_crossing bigint>>"
)


def split_headline_and_paragraphs(text: Column) -> Column:
    """Split a text into contiguous sections: the first sentence, then each line, including trailing whitespace."""
    parts = regexp_extract_all(
        text, lit(r"(?s)\A(?=.)\s*+[^\n]*?(?:[.!?]\s+|\n\s*|\z)|[^\n]+\s*"), 0
    )
    return bind(
        running_sums(transform(parts, lambda part: F.length(part))),
        lambda ends: transform(
            ends,
            lambda end, index: struct(
                when(index == 0, "headline").otherwise("paragraph").alias("field"),
                coalesce(get(ends, index - 1), lit(0)).alias("start"),
                end.alias("end"),
            ),
        ),
    )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sections: Column | None = None,
    rule: str = "last",
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_unattributed, sections)`` for every row, including duplicates.

    ``sections`` is an array of ``(field, start, end)`` in code points, end exclusive, and defaults to
    ``split_headline_and_paragraphs``. Each section is returned with ``n_tokens`` and ``n_crossing``,
    the number of tokens that cross its boundaries. ``rule`` controls how those tokens are attributed:

    - ``last``: to the section containing the token's last character. A word token that includes
      its leading space is therefore attributed to the word's section.
    - ``first``: to the section containing the token's first character.
    - ``proportional``: to each section, in proportion to its share of the token's characters.

    Sections may overlap or nest and are counted independently. Tokens attributed to no section are
    reported in ``n_unattributed``. Sections are clipped to the text, null bounds default to the start
    or end of the text, and a null array is treated as empty. A null or empty text has no tokens.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {ATTRIBUTION_RULES}")
    spans = (
        split_headline_and_paragraphs(clean_text(docs))
        if sections is None
        else sections
    )
    input_df = docs.select(
        "doc_id",
        clean_text(docs).alias("text"),
        array_compact(
            spans.cast("array<struct<field string, start bigint, end bigint>>")
        ).alias("sections"),
    )
    return input_df.mapInArrow(
        partial(_count_batches, vocabulary, rule),
        extend_schema(input_df.select("doc_id"), _COUNTS_SCHEMA),
    )


def _count_batches(
    vocabulary: Vocabulary, rule: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    token_sizes = np.fromiter(map(len, vocabulary.tokens), np.int64)
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            yield _count_batch_tokens(batch[chunk], encoder, token_sizes, rule)


def _count_batch_tokens(
    batch: pa.RecordBatch, encoder: Encoder, token_sizes: np.ndarray, rule: str
) -> pa.RecordBatch:
    """Count tokens for a batch of documents, using offsets into their concatenated texts."""
    token_ids = [encoder.encode(text) for text in batch["text"].to_pylist()]
    token_offsets = sizes_to_offsets([len(ids) for ids in token_ids])
    starts, ends = _character_spans(
        batch["text"], sizes_to_offsets(token_sizes[np.concatenate(token_ids)])
    )

    text_offsets = sizes_to_offsets(pc.utf8_length(batch["text"]).to_numpy())
    section_offsets = sizes_to_offsets(
        pc.list_value_length(batch["sections"]).fill_null(0).to_numpy()
    )
    fields, section_starts, section_ends = batch["sections"].flatten().flatten()
    doc_indices = offsets_to_segment_ids(section_offsets)
    base = text_offsets[doc_indices]
    length = np.diff(text_offsets)[doc_indices]
    lower = base + np.clip(section_starts.fill_null(0).to_numpy(), 0, length)
    upper = np.maximum(
        lower,
        base
        + np.minimum(section_ends.fill_null(int(text_offsets[-1])).to_numpy(), length),
    )

    rule_spans = {
        "first": (starts, starts + 1),
        "last": (ends - 1, ends),
        "proportional": (starts, ends),
    }[rule]
    n_overlapping = np.searchsorted(starts, upper) - np.searchsorted(
        ends, lower, "right"
    )
    n_contained = np.maximum(
        0, np.searchsorted(ends, upper, "right") - np.searchsorted(starts, lower)
    )
    section_counts = {
        "field": fields,
        "start": lower - base,
        "end": upper - base,
        "n_tokens": _count_tokens_before(upper, *rule_spans)
        - _count_tokens_before(lower, *rule_spans),
        "n_crossing": np.where(upper > lower, n_overlapping - n_contained, 0),
    }
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(token_offsets),
            "n_unattributed": segment_sums(
                _uncovered_fractions(lower, upper, text_offsets[-1], *rule_spans),
                token_offsets,
            ),
            "sections": to_list_array(
                pa.record_batch(section_counts).to_struct_array(), section_offsets
            ),
        }
    )


def _character_spans(
    texts: pa.Array, byte_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's character span, including any multi-byte character it only partly covers."""
    data, _ = get_bytes_and_offsets(texts)
    cumulative_chars = np.cumsum((data & 0xC0) != 0x80)
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )


def _count_tokens_before(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the spans before each position. A position splits at most one span, which counts fractionally."""
    n_complete = np.searchsorted(ends, positions, "right")
    in_bounds = np.flatnonzero(n_complete < len(ends))
    start = starts[n_complete[in_bounds]]
    end = ends[n_complete[in_bounds]]
    counts = n_complete.astype(float)
    counts[in_bounds] += np.maximum(0, positions[in_bounds] - start) / (end - start)
    return counts


def _uncovered_fractions(
    lower: np.ndarray,
    upper: np.ndarray,
    n_chars: int,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Return the fraction of each span that is not covered by any section."""
    coverage = np.cumsum(
        np.bincount(lower, minlength=n_chars + 1)
        - np.bincount(upper, minlength=n_chars + 1)
    )
    cumulative_uncovered = sizes_to_offsets(coverage == 0)
    return (cumulative_uncovered[ends] - cumulative_uncovered[starts]) / (ends - starts)
