"""Lead representations: the submitted JSON, the parsed fields and the XML sent downstream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from leadflow.functions import json_text
from leadflow.functions.evaluation import all_once, evaluate_once
from leadflow.functions.json_tree import object_to_xml
from leadflow.functions.xml_text import to_typed_xml
from leadflow.operators.lookups import build_key_filter
from leadflow.sources.logs import deduplicate_log
from leadflow.sources.schemas import LEAD_SCHEMA

# Source and sequence form the natural key that identifies a lead across datasets and duplicates.
LEAD_KEY = ("lead_source", "lead_sequence")
HAS_LEAD_KEY = "lead_source IS NOT NULL AND lead_sequence IS NOT NULL"

XML_ROOT = "root"
INVALID_LEAD_XML = "<error>Invalid lead</error>"


def lead_fields() -> list[Column]:
    """Flatten the ``lead`` struct into four columns."""
    field_paths = {
        "sequence": "Id.Sequence",
        "source": "Id.Source",
        "name": "Id.Name",
        "val": "Val",
    }
    return [expr(f"lead.{path} AS lead_{name}") for name, path in field_paths.items()]


def has_id() -> Column:
    """Return whether the ``lead`` struct has an ``Id`` object, even an empty one."""
    return expr("lead.Id IS NOT NULL AS has_id")


def bodies(submissions: DataFrame) -> DataFrame:
    """Return the distinct ``(seq, body)`` rows of the submission log.

    Downstream expressions are kept out of the aggregate, which would otherwise emit a copy of the body per reference.
    """
    return all_once(submissions.select("seq", "body").distinct())


def with_body(selected: DataFrame, submissions: DataFrame) -> DataFrame:
    """Join ``body`` from the log by ``seq`` onto materialized rows that were selected without it.

    If ``selected`` is small, other bodies are filtered out during the log scan and never shuffled.
    """
    filtered_bodies = build_key_filter(selected, ["seq"])(
        submissions.select("seq", "body")
    )
    return selected.join(deduplicate_log(filtered_bodies), "seq")


def with_lead_key(submissions: DataFrame) -> DataFrame:
    """Add ``lead_source`` and ``lead_sequence`` from the body; null unless it is a JSON object."""
    lead_id = json_text.parse_json_object(col("body"), LEAD_SCHEMA)["Id"]
    return (
        submissions.withColumn("_id", evaluate_once(lead_id))
        .selectExpr("*", "_id.Source AS lead_source", "_id.Sequence AS lead_sequence")
        .drop("_id")
    )


def canonical_json(body: Column) -> Column:
    """Normalize the body to canonical JSON. Intake accepts any body, so a malformed one becomes the string ``null``."""
    return coalesce(json_text.normalize(body), lit("null"))


def with_lead_json(submissions: DataFrame) -> DataFrame:
    """Add ``lead_json``, the body as canonical JSON, and ``body_valid``."""
    is_valid = expr(r"lead_json != 'null' OR btrim(body, ' \t\r\n') <=> 'null'")
    return submissions.withColumn("lead_json", canonical_json(col("body"))).withColumn(
        "body_valid", is_valid
    )


def lead_xml(body: Column) -> Column:
    """Convert the body to XML. Anything but a JSON object becomes an error document instead of being rejected."""
    return coalesce(object_to_xml(body, XML_ROOT), lit(INVALID_LEAD_XML))


def with_lead_xml(submissions: DataFrame) -> DataFrame:
    """Add ``lead_xml`` and a ``converted`` flag indicating whether the conversion succeeded."""
    is_converted = col("lead_xml") != INVALID_LEAD_XML
    return submissions.withColumn("lead_xml", lead_xml(col("body"))).withColumn(
        "converted", is_converted
    )


def with_queued_lead_xml(payloads: DataFrame) -> DataFrame:
    """Add ``lead_xml`` by serializing the ``lead`` struct using the schema it was read with."""
    return payloads.withColumn(
        "lead_xml",
        to_typed_xml(col("lead"), payloads.schema["lead"].dataType, XML_ROOT),
    )
