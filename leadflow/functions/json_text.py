"""Strict JSON parsing and canonical JSON serialization in the JVM.

Spark's parsers are too lenient for request validation: they ignore trailing text after the first
value and return partial results for malformed documents. Its writers and the variant type reformat
numbers or reorder members. The expressions in this module avoid both problems.

The JVM parser also rejects valid documents with very deep nesting or very long keys. Long inputs
that it rejects therefore fall back to ``json_deep``; short inputs are never sent to Python.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    concat,
    contains,
    equal_null,
    exists,
    from_json,
    get,
    get_json_object,
    lit,
    ltrim,
    make_valid_utf8,
    map_entries,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    startswith,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from leadflow.functions import json_deep
from leadflow.functions.evaluation import bind

# Inputs of up to this many bytes are too short to hit any JVM parser limit.
_WITHIN_LIMITS_BYTES = 1900

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}

# These patterns assume valid JSON. All quantifiers are possessive, so matching takes linear time and constant stack.
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_OR_WHITESPACE_PATTERN = rf'("{_STRING_CONTENT_PATTERN}")|[ \t\r\n]++'
_SCALAR_PATTERN = rf'"({_STRING_CONTENT_PATTERN})"|([-0-9][-+.eE0-9]*+|true|false)'

# Canonical JSON escapes only quotes, backslashes, control characters and these line separators.
_LINE_SEPARATORS = "\x85\u2028\u2029"
_ESCAPES = {
    char: json.dumps(char)[1:-1]
    for char in [*map(chr, range(0x20)), '"', "\\", *_LINE_SEPARATORS]
}

_ESCAPE_CANDIDATE_PATTERN = (
    rf"\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\u....|\\/|[{_LINE_SEPARATORS}]"
)
_CANONICAL_RUN_PATTERN = rf"(?:[^\\{_LINE_SEPARATORS}]++|\\[^u/])++"


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one strict JSON value. The result is never null."""
    is_jvm_valid = _is_sentinel_intact(*_parse_with_sentinel(text))
    return is_jvm_valid | _is_valid_by_fallback(text, is_jvm_valid)


def starts_with_token(text: Column, character: str) -> Column:
    """Check whether ``text`` starts with ``character``, such as ``{``, ignoring leading JSON whitespace."""
    return startswith(ltrim(text, lit(" \t\r\n")), lit(character))


def parse_json_object(text: Column, schema: StructType | str) -> Column:
    """Parse a strict JSON object into a struct or map. Return null for any other input.

    String fields hold non-string values as compact JSON, and struct fields are null unless
    the value is an object.
    """
    is_jvm_valid = _is_sentinel_intact(*_parse_with_sentinel(text))
    fallback = _parse_object_fallback(
        when(_may_exceed_parser_limits(text) & ~is_jvm_valid, text), schema
    )
    return when(
        starts_with_token(text, "{") & is_jvm_valid,
        from_json(text, schema, _STRICT_JSON_OPTIONS),
    ).otherwise(fallback)


def parse_json_string(text: Column) -> Column:
    """Decode a strict JSON string. Return null for any other input."""
    items, sentinel = _parse_with_sentinel(text)
    content = bind(
        items,
        lambda parsed: when(_is_sentinel_intact(parsed, sentinel), get(parsed, 0)),
    )
    return when(starts_with_token(text, '"'), content)


def parse_raw_members(text: Column) -> Column:
    """Parse a strict JSON object into ``array<struct<name, text, nested>>``. Return null for any other input.

    Member order and duplicate keys are preserved. The ``text`` field holds a string's content, or the
    source text of a number or boolean. ``nested`` is true if the value is an object or array.
    """
    # Rewrite each scalar as a string prefixed with "=". This stops the parser from reformatting
    # numbers and distinguishes scalars from nested values, which it also returns as strings.
    prefixed_json = regexp_replace(text, _SCALAR_PATTERN, '"=$1$2"')
    # The prefix lengthens keys, so a long input that the JVM parser accepted may now exceed its limits.
    schema = "map<string,string>"
    is_long = _may_exceed_parser_limits(text)
    fallback = when(
        is_long, _parse_object_fallback(when(is_long, prefixed_json), schema)
    )
    members = transform(
        map_entries(
            fallback.otherwise(from_json(prefixed_json, schema, _STRICT_JSON_OPTIONS))
        ),
        lambda member: struct(
            substr(member.key, lit(2)).alias("name"),
            substr(member.value, lit(2)).alias("text"),
            (~member.value.startswith("=")).alias("nested"),
        ),
    )
    return when(starts_with_token(text, "{") & is_json(text), members)


def normalize(text: Column) -> Column:
    """Minify a strict JSON value and canonicalize its escapes. Return null for any other input.

    Member order and number formatting are preserved.
    """
    items, sentinel = _parse_with_sentinel(text)
    minified = regexp_replace(text, _STRING_OR_WHITESPACE_PATTERN, "$1")
    fallback = when(
        _is_valid_by_fallback(text, _is_sentinel_intact(items, sentinel)), minified
    )

    def minify(parsed: Column) -> Column:
        # Input that already matches the parser's compact output has no whitespace to strip.
        return when(
            _is_sentinel_intact(parsed, sentinel),
            when(get(parsed, 0) == text, text).otherwise(minified),
        )

    return bind(coalesce(bind(items, minify), fallback), _normalize_escapes)


def write(value: Column) -> Column:
    """Serialize a struct or array to canonical JSON, including null fields."""
    return bind(to_json(value, {"ignoreNullFields": "false"}), _normalize_escapes)


def quote(text: Column) -> Column:
    """Encode ``text`` as a canonical JSON string."""
    return btrim(write(array(text)), lit("[]"))


def _parse_with_sentinel(text: Column) -> tuple[Column, Column]:
    """Parse ``[<text>,<sentinel>]``, where the sentinel is a hash of ``text`` so the input cannot spoof it.

    The sentinel is the second and final element only if ``text`` is exactly one complete value.
    Any extra content adds elements, causes a syntax error or closes the array early.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(lit("["), text, lit(","), sentinel, lit("]"))
    return from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS), sentinel


def _is_sentinel_intact(items: Column, sentinel: Column) -> Column:
    return equal_null(F.slice(items, 2, 2), array(sentinel))


def _may_exceed_parser_limits(text: Column) -> Column:
    return octet_length(text) > _WITHIN_LIMITS_BYTES


def _is_valid_by_fallback(text: Column, is_jvm_valid: Column) -> Column:
    rejected_text = when(_may_exceed_parser_limits(text) & ~is_jvm_valid, text)
    return _parse_json_fallback(
        rejected_text, BooleanType(), lambda value: True
    ).isNotNull()


def _parse_object_fallback(text: Column, schema: StructType | str) -> Column:
    data_type = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    string_schema = _with_string_leaves(data_type)
    return _parse_json_fallback(
        text, string_schema, lambda value: _coerce_to_type(value, string_schema)
    ).try_cast(data_type)


def _parse_json_fallback(
    text: Column, data_type: DataType, convert: Callable[[Any], Any]
) -> Column:
    """Parse a mostly null column in an Arrow UDF and apply ``convert`` to each value. Invalid JSON yields null."""
    arrow_type = to_arrow_type(data_type)

    def parse_document(document: str | None) -> Any:
        try:
            return document and convert(json_deep.parse(document))
        except ValueError:
            return None

    @arrow_udf(data_type)
    def parse_json_batch(documents: pa.Array) -> pa.Array:
        if documents.null_count == len(documents):
            return pa.nulls(len(documents), arrow_type)
        return pa.array(map(parse_document, documents.to_pylist()), arrow_type)

    return parse_json_batch(make_valid_utf8(text))


def _with_string_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_string_leaves(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, MapType):
        return MapType(StringType(), _with_string_leaves(data_type.valueType))
    return (
        ArrayType(_with_string_leaves(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else StringType()
    )


def _coerce_to_type(value: Any, data_type: DataType) -> Any:
    """Coerce a value to a schema with string leaves, as ``parse_json_object`` does. Schema depth bounds the recursion."""
    if isinstance(data_type, StructType) and type(value) is dict:
        return {
            field.name: _coerce_to_type(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, MapType) and type(value) is dict:
        return [
            (
                _coerce_to_type(key, data_type.keyType),
                _coerce_to_type(member, data_type.valueType),
            )
            for key, member in value.items()
        ]
    if isinstance(data_type, ArrayType) and type(value) is list:
        return [_coerce_to_type(item, data_type.elementType) for item in value]
    if isinstance(data_type, StringType) and value is not None:
        return (
            value if isinstance(value, str) else json_deep.to_compact_json(value)
        ).encode(errors="replace")
    return None


def _normalize_escapes(document: Column) -> Column:
    escape_map = from_json(lit(json.dumps(_ESCAPES)), "map<string,string>")

    def normalize_segment(segment: Column) -> Column:
        character = get_json_object(concat(lit('"'), segment, lit('"')), "$")
        canonical = coalesce(try_element_at(escape_map, character), character)
        return when(
            segment.rlike(rf"\A(?:{_ESCAPE_CANDIDATE_PATTERN})"), canonical
        ).otherwise(segment)

    segments = regexp_extract_all(
        document, lit(f"{_CANONICAL_RUN_PATTERN}|{_ESCAPE_CANDIDATE_PATTERN}"), 0
    )
    escape_markers = lit(["\\u", "\\/", *_LINE_SEPARATORS])
    has_escape_candidates = exists(
        escape_markers, lambda marker: contains(document, marker)
    )
    return when(
        has_escape_candidates, array_join(transform(segments, normalize_segment), "")
    ).otherwise(document)
