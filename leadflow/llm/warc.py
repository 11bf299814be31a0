"""Convert ARC archives to WARC 1.1, and read and write WARC files.

ARC records have no identifier, type or digest, so these are synthesised. Responses are deduplicated by
payload: one keeps the payload and the others become revisit records that refer to it. Deduplication
uses digests only; payloads are shuffled only if the revisit table is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    isnull,
    lit,
    lpad,
    nullif,
    regexp_replace,
    replace,
    rpad,
    sha1,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from leadflow.functions.evaluation import bind
from leadflow.llm import archive_files
from leadflow.llm.arc import read_arc
from leadflow.operators.lookups import broadcast_if_small
from leadflow.operators.skew import salted_lookup, with_group_aggregates
from leadflow.session import materialize

# Maps record column names to WARC header field names.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "truncated": "WARC-Truncated",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
}

# Constants defined by the WARC standard and RFC 4122.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http;msgtype=response"
_URL_NAMESPACE = bytes.fromhex("6ba7b8119dad11d180b400c04fd430c8")


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    output_dir: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Convert the ARC files at ``source`` to WARC files in a new ``output_dir``. See ``from_arc`` for the rules."""
    write_warc(
        from_arc(read_arc(spark, source), precedence, min_revisit_bytes), output_dir
    )


def from_arc(
    arc_df: DataFrame, precedence: Column | None = None, min_revisit_bytes: int = 0
) -> DataFrame:
    """Convert ``read_arc`` rows to WARC records, skipping rows with a null payload, which only report corruption.

    - The record ID is a name-based UUID of the file and offset, so IDs are stable across reruns.
    - File descriptions become ``warcinfo``, HTTP and DNS responses ``response``, and the rest ``resource``.
    - Incomplete dates are padded with zeros, and invalid dates fall back to the Unix epoch.
    - Among intact HTTP responses with identical payloads of at least ``min_revisit_bytes``, the one with
      the highest ``precedence`` (by default the earliest) remains a response. Nulls rank lowest, and the
      record ID breaks ties. The duplicates become ``revisit`` records that keep only their HTTP header.
    """
    is_http = F.length("http_header") > 0
    record_type = (
        when(is_http | col("url").startswith("dns:"), "response")
        .when(col("url").startswith("filedesc://"), "warcinfo")
        .otherwise("resource")
    )
    records = arc_df.filter("payload IS NOT NULL").select(
        record_type.alias("record_type"),
        _record_id(concat_ws("#", "file", "offset")).alias("record_id"),
        _to_iso_date(col("date")).alias("date"),
        when(record_type != "warcinfo", replace("url", lit(" "), lit("%20"))).alias(
            "url"
        ),
        nullif("ip", lit("0.0.0.0")).alias("ip"),
        when(col("problem").isNotNull(), "unspecified").alias("truncated"),
        when(record_type != "warcinfo", sha1_digest(col("payload"))).alias(
            "payload_digest"
        ),
        when(is_http, _HTTP_RESPONSE)
        .otherwise(col("content_type"))
        .alias("content_type"),
        "http_header",
        "payload",
        (
            -rpad("date", 17, "0").cast("long") if precedence is None else precedence
        ).alias("precedence"),
    )
    dedup_candidates = records.filter(
        is_http & isnull("truncated") & (F.length("payload") >= min_revisit_bytes)
    )
    joined_df = records.join(
        broadcast_if_small(_find_revisits(dedup_candidates)), "record_id", "left"
    )
    is_revisit = col("refers_to").isNotNull()
    warc_df = joined_df.withColumns(
        {
            "record_type": when(is_revisit, "revisit").otherwise(col("record_type")),
            "profile": when(is_revisit, _REVISIT_PROFILE),
            "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
        }
    ).withColumn("block_digest", sha1_digest(concat("http_header", "payload")))
    return warc_df.select(*HEADER_FIELDS, "http_header", "payload")


def write_warc(records: DataFrame, output_dir: str) -> None:
    """Write ``*.warc.gz`` files to a new directory, omitting null header fields and treating null content as empty."""
    block = concat(*(coalesce(part, lit(b"")) for part in ("http_header", "payload")))
    fields = [
        concat(lit(f"{name}: "), translate(column, "\r\n", "  "))
        for column, name in HEADER_FIELDS.items()
    ]
    header = concat_ws(
        "\r\n",
        lit("WARC/1.1"),
        *fields,
        concat(lit("Content-Length: "), F.length(block)),
    )
    blank_line = lit(b"\r\n\r\n")
    serialized = records.select(
        concat(header.cast("binary"), blank_line, block, blank_line).alias("record")
    )
    archive_files.write_records(serialized, output_dir, ".warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the records at ``path`` as ``file``, the ``HEADER_FIELDS``, ``http_header``, ``payload`` and ``problem``.

    ``problem`` is ``unreadable header``, ``truncated``, ``wrong digest``, or null for a valid record.
    """
    schema = ", ".join(
        [
            *(f"{name} string" for name in HEADER_FIELDS),
            "http_header binary, payload binary",
        ]
    )
    records = archive_files.read_records(spark, path, parse_warc, schema)
    has_sha1 = col("block_digest").rlike("^sha1:[A-Z2-7]{32}$")
    digest_mismatch = has_sha1 & (
        col("block_digest") != sha1_digest(concat("http_header", "payload"))
    )
    return records.withColumn(
        "problem", coalesce("problem", when(digest_mismatch, "wrong digest"))
    )


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record each revisit refers to (null for other records)."""
    records = materialize(records)
    originals = records.groupBy(col("record_id").alias("refers_to")).agg(
        F.min(struct(*columns)).alias("original")
    )
    revisits = salted_lookup(
        records.filter("refers_to IS NOT NULL"),
        originals,
        ["refers_to"],
        spread_by="record_id",
    )
    return records.filter("refers_to IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )


def sha1_digest(content: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest of ``content``, prefixed with ``sha1:``."""

    def hex_to_base32(digest: Column) -> Column:
        groups = [
            lpad(conv(substring(digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        ]
        return translate(
            concat(*groups),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return concat(lit("sha1:"), bind(sha1(content), hex_to_base32))


def parse_warc(stream: BinaryIO) -> Iterator[dict]:
    """Parse the records of a decompressed file. After a malformed record, resume at the next WARC version line."""
    header_to_column = {name.lower(): column for column, name in HEADER_FIELDS.items()}
    is_resyncing = False
    for line in stream:
        fields = _read_header_fields(stream) if line.startswith(b"WARC/") else {}
        if not fields.get("content-length", "").isdecimal():
            if line.strip() and not is_resyncing:
                is_resyncing = True
                yield {"problem": "unreadable header"}
            continue
        length = int(fields["content-length"])
        is_resyncing = False
        block = archive_files.read_block(stream, length)
        is_http = fields.get("content-type", "").startswith("application/http")
        header, payload = (
            archive_files.split_http_response(block) if is_http else (b"", block)
        )
        known_fields = {
            header_to_column[name]: value
            for name, value in fields.items()
            if name in header_to_column
        }
        problem = "truncated" if len(block) < length else None
        yield known_fields | {
            "http_header": header,
            "payload": payload,
            "problem": problem,
        }


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to the next blank line, keyed by lowercase name. Indented lines are continuations."""
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip():
        if name and line[0] in " \t":
            fields[name] += f" {line.strip()}"
        else:
            raw_name, _, value = line.partition(":")
            fields[name := raw_name.lower()] = value.strip()
    return fields


def _find_revisits(responses: DataFrame) -> DataFrame:
    """Map each response with a duplicate payload to its original. Uses SHA-256, as SHA-1 has known collisions."""
    entry = struct("precedence", "record_id", "url", "date").alias("entry")
    digests = materialize(
        responses.select(
            "record_id", unhex(sha2("payload", 256)).alias("content"), entry
        )
    )
    ranked_df = with_group_aggregates(
        digests, ["content"], F.max("entry").alias("first"), spread_by="record_id"
    )
    return ranked_df.filter("record_id != first.record_id").selectExpr(
        "record_id",
        "first.record_id AS refers_to",
        "first.url AS refers_to_url",
        "first.date AS refers_to_date",
    )


def _record_id(name: Column) -> Column:
    """Return the version 5 UUID of a URL, formatted as a URN in angle brackets."""

    def format_uuid(digest: Column) -> Column:
        variant = translate(substring(digest, 17, 1), "01234567cdef", "89ab89ab89ab")
        parts = [
            substring(digest, start, length)
            for start, length in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
        ]
        return format_string(
            "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts[:3], variant, *parts[3:]
        )

    return bind(sha1(concat(lit(_URL_NAMESPACE), name.cast("binary"))), format_uuid)


def _to_iso_date(arc_date: Column) -> Column:
    iso_date = regexp_replace(
        rpad(arc_date, 14, "0"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    return when(iso_date.try_cast("timestamp").isNotNull(), iso_date).otherwise(
        "1970-01-01T00:00:00Z"
    )
