"""Two traversals of arbitrarily nested JSON: XML serialization and path extraction.

Column expressions cannot recurse, so these run in Python workers on Arrow batches.
"""

import json
import re
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import StringType

from leadflow.functions import json_deep
from leadflow.functions.json_deep import Number

# Characters that XML 1.0 allows at the start of a name and within a name. The colon is excluded
# because it denotes a namespace prefix.
_XML_NAME_START_CHARS = (
    "A-Z_a-z\xc0-\xd6\xd8-\xf6\xf8-\u02ff\u0370-\u037d\u037f-\u1fff\u200c\u200d\u2070-\u218f"
    "\u2c00-\u2fef\u3001-\ud7ff\uf900-\ufdcf\ufdf0-\ufffd\U00010000-\U000effff"
)
_XML_NAME_CHARS = _XML_NAME_START_CHARS + "\\-.0-9\xb7\u0300-\u036f\u203f\u2040"
_INVALID_NAME_CHAR_PATTERN = re.compile(
    f"^[^{_XML_NAME_START_CHARS}]|[^{_XML_NAME_CHARS}]"
)

_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    Number: "number",
    bool: "boolean",
}
_PATH_SEGMENT_PATTERN = re.compile(r"[.\[][^.\[]*")
_BATCH_BYTES = 1 << 20


def object_to_xml(text: Column, root_tag: str) -> Column:
    """Convert a strict JSON object to an XML element named ``root_tag``. Return null for any other input.

    Members become child elements, and arrays become repeated elements. Scalar members named
    ``@name`` and ``#text`` become an attribute and text content. Numbers keep their original formatting.
    """
    return _map_documents(
        text,
        lambda value: _render_element(root_tag, value) if type(value) is dict else None,
    )


def shape(text: Column) -> Column:
    """Encode the structure of a strict JSON value as a string. Return null for any other input.

    Documents with the same structure have the same encoding. Only the last segment of each path is
    stored, so the output size is at most linear in the document size.
    """
    return _map_documents(text, _encode_shape)


def explode_shapes(shapes_df: DataFrame) -> DataFrame:
    """Explode the ``shape`` column into one row per entry, replacing it with ``json_path, json_type, occurrences``.

    Full paths are emitted at every depth, so their total size is quadratic in the document's depth.
    """
    schema = (
        shapes_df.drop("shape")
        .selectExpr("*", "'' AS json_path", "'' AS json_type", "0L AS occurrences")
        .schema
    )
    return shapes_df.mapInArrow(_explode_shape_batches, schema)


def escape_xml_name(name: str) -> str:
    """Escape each character that is invalid at its position in an XML name as ``_xHHHH_``."""
    if name.isascii() and name.isidentifier():
        return name
    return (
        _INVALID_NAME_CHAR_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", name)
        or "_"
    )


def _map_documents(text: Column, convert: Callable[[Any], str | None]) -> Column:
    @arrow_udf(StringType())
    def convert_documents(documents: pa.Array) -> pa.Array:
        decode = json.JSONDecoder(
            parse_int=Number, parse_float=Number, parse_constant=_reject_constant
        ).decode

        def parse(document: str) -> Any:
            try:
                return decode(document)
            except RecursionError:
                return json_deep.parse(document)

        results = []
        for document in documents.to_pylist():
            try:
                result = convert(parse(document or ""))
            except ValueError:
                result = None
            # JSON escapes can produce unpaired surrogates, which UTF-8 cannot encode.
            results.append(result and result.encode(errors="replace"))
        return pa.array(results, pa.string())

    return convert_documents(make_valid_utf8(text))


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _render_element(tag: str, value: dict) -> str:
    """Render an element using a stack of XML fragments and unexpanded elements to avoid the recursion limit."""
    fragments, stack = [], [(tag, value)]
    while stack:
        if type(item := stack.pop()) is tuple:
            stack += reversed(_expand_element(*item))
        else:
            fragments.append(item)
    return "".join(fragments)


def _expand_element(tag: str, value: dict | list) -> list[str | tuple]:
    attributes, content = "", []
    if type(value) is list:
        content = [_render_child(tag, item) for item in value]
    else:
        for name, member in value.items():
            if type(member) is list:
                content += [
                    _render_child(escape_xml_name(name), item) for item in member
                ]
            elif type(member) is dict or not (name.startswith("@") or name == "#text"):
                content.append(_render_child(escape_xml_name(name), member))
            elif name != "#text":
                escaped_value = _render_scalar(member).replace('"', "&quot;")
                attributes += f' {escape_xml_name(name[1:])}="{escaped_value}"'
            elif member is not None:
                content.append(_render_scalar(member))
    return (
        [f"<{tag}{attributes}>", *content, f"</{tag}>"]
        if content
        else [f"<{tag}{attributes} />"]
    )


def _render_child(tag: str, value: Any) -> str | tuple:
    if type(value) is dict or type(value) is list:
        return tag, value
    return f"<{tag} />" if value is None else f"<{tag}>{_render_scalar(value)}</{tag}>"


def _render_scalar(scalar: str | bool | None) -> str:
    if isinstance(scalar, str):
        return scalar.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
    return {True: "true", False: "false", None: ""}[scalar]


def _encode_shape(document: Any) -> str:
    """Run-length encode the paths in preorder as ``(segments to pop, next segment, counts by type, run length)``."""
    path_deltas, stack, current_depth = [], [(0, "$", _build_path_tree(document))], 0
    while stack:
        depth, segment, (counts, children) = stack.pop()
        path_deltas.append((current_depth - depth, segment, counts))
        current_depth = depth + 1
        if children:
            stack += [(current_depth, *child) for child in children.items()]
    return json.dumps([(*delta, len(list(run))) for delta, run in groupby(path_deltas)])


def _build_path_tree(document: Any) -> tuple[dict, dict]:
    """Build a trie of ``(counts by type, children by segment)`` nodes. Identical path strings share a node."""
    root = {}, {}
    queue = [(root, document)]
    for node, value in queue:
        counts = node[0]
        json_type = _TYPE_NAMES.get(type(value), "null")
        counts[json_type] = counts.get(json_type, 0) + 1
        if type(value) is dict:
            for name, member in value.items():
                child = node
                for segment in _PATH_SEGMENT_PATTERN.findall(f".{name}"):
                    child = child[1].setdefault(segment, ({}, {}))
                queue.append((child, member))
        elif type(value) is list and value:
            child = node[1].setdefault("[]", ({}, {}))
            queue += [(child, item) for item in value]
    return root


def _explode_shape_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield shape entries in size-bounded batches, since a single expanded shape may not fit in memory."""

    def build_batch(
        passthrough: pa.RecordBatch, entries: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, paths, json_types, counts = zip(*entries)
        columns = [column.take(pa.array(row_indices)) for column in passthrough.columns]
        columns += [
            pa.array(paths, pa.string()),
            pa.array(json_types),
            pa.array(counts),
        ]
        return pa.record_batch(
            columns,
            [*passthrough.column_names, "json_path", "json_type", "occurrences"],
        )

    for batch in batches:
        passthrough, entries, buffered_bytes = batch.drop_columns("shape"), [], 0
        for row_index, encoded_shape in enumerate(batch["shape"].to_pylist()):
            for path, json_type, count in _decode_shape(encoded_shape or "[]"):
                entries.append((row_index, path, json_type, count))
                if (buffered_bytes := buffered_bytes + len(path)) >= _BATCH_BYTES:
                    yield build_batch(passthrough, entries)
                    entries, buffered_bytes = [], 0
        if entries:
            yield build_batch(passthrough, entries)


def _decode_shape(encoded_shape: str) -> Iterator[tuple[bytes, str, int]]:
    path, segment_ends = b"", [0]
    for pop_count, segment, counts, run_length in json.loads(encoded_shape):
        for _ in range(run_length):
            del segment_ends[len(segment_ends) - pop_count :]
            path = path[: segment_ends[-1]] + segment.encode(errors="replace")
            segment_ends.append(len(path))
            for json_type, count in counts.items():
                yield path, json_type, count
