"""XML serialization for values with a known schema, built from string expressions.

Spark's ``to_xml`` indents its output, omits null fields and does not escape ``>``, all of which
would affect the downstream API.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from leadflow.functions.json_tree import escape_xml_name

_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def to_typed_xml(value: Column, schema: DataType, tag: str) -> Column:
    """Serialize ``value`` as a ``tag`` element with one child per field. Nulls become self-closing tags."""
    if isinstance(schema, StructType):
        children = [
            _render_field(
                value[field.name], field.dataType, escape_xml_name(field.name)
            )
            for field in schema
        ]
        content = when(value.isNotNull(), concat(*children))
    elif isinstance(schema, ArrayType):
        content = when(size(value) > 0, _render_field(value, schema, tag))
    else:
        content = value.cast("string")
        for character, entity in _ENTITIES.items():
            content = replace(content, lit(character), lit(entity))
    return coalesce(
        concat(lit(f"<{tag}>"), content, lit(f"</{tag}>")), lit(f"<{tag} />")
    )


def _render_field(value: Column, schema: DataType, tag: str) -> Column:
    if not isinstance(schema, ArrayType):
        return to_typed_xml(value, schema, tag)
    items = transform(value, lambda item: to_typed_xml(item, schema.elementType, tag))
    return coalesce(array_join(items, ""), lit(f"<{tag} />"))
