"""Column expressions for the headers and query strings of logged HTTP requests."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    get,
    lit,
    regexp_count,
    transform,
    when,
)

from leadflow.functions.evaluation import bind
from leadflow.functions.text import equals_ignore_ascii_case

# Patterns for the unencoded forms of special query string characters; None if encoding is required.
_UNENCODED_CHAR_PATTERNS = {
    " ": "[ +]",
    "%": "%(?![0-9a-f]{2})",
    "+": None,
    "&": None,
    "=": None,
}


def get_first_header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching ``name`` (ASCII case-insensitive), even if null or empty."""
    return get(
        F.filter(
            headers, lambda header: equals_ignore_ascii_case(header["name"], name)
        ),
        0,
    )["value"]


def replace_first_header(headers: Column, name: str, value: Column) -> Column:
    """Set the first header matching ``name`` to ``value``, leaving the other headers unchanged."""
    position = array_position(
        transform(
            headers, lambda header: equals_ignore_ascii_case(header["name"], name)
        ),
        True,
    )
    return bind(
        position - 1,
        lambda match_index: transform(
            headers,
            lambda header, index: when(
                index == match_index, header.withField("value", value)
            ).otherwise(header),
        ),
    )


def has_query_flag(query_string: Column, name: str) -> Column:
    """Check whether parameter ``name`` appears exactly once and equals ``true`` (both ASCII case-insensitive).

    Matching every URL-encoded form of the name and value avoids decoding the whole query string,
    which fails in Spark if any escape sequence is malformed.
    """
    param_pattern = rf"(?i)(?:\A|&){_build_url_encoded_pattern(name)}="
    is_true = query_string.rlike(
        rf"{param_pattern}{_build_url_encoded_pattern('true')}(?:&|\z)"
    )
    return coalesce(
        is_true & (regexp_count(query_string, lit(param_pattern)) == 1), lit(False)
    )


def _build_url_encoded_pattern(text: str) -> str:
    pattern = ""
    for character in text:
        case_variants = (
            sorted({character.lower(), character.upper()})
            if character.isascii()
            else [character]
        )
        encoded_patterns = [
            "".join(f"%{byte:02x}" for byte in variant.encode())
            for variant in case_variants
        ]
        unencoded_pattern = _UNENCODED_CHAR_PATTERNS.get(
            character, re.escape(character)
        )
        pattern += f"(?:{'|'.join([unencoded_pattern, *encoded_patterns] if unencoded_pattern else encoded_patterns)})"
    return pattern
