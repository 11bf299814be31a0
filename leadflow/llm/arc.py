"""Reader for the legacy ARC format, versions 1 and 2.

An ARC file is a sequence of records, each consisting of a header line, a content block of the declared length
and a newline. It starts with a ``filedesc://`` record, whose version determines the header fields.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from leadflow.llm.archive_files import read_block, read_records, split_http_response

# Header line fields. Old crawlers left spaces in URLs and content types, and omitted seconds from dates.
_SHARED_FIELDS = (
    rb"(?P<url>\S.*?) (?P<ip>[-0-9A-Fa-f.:]+) (?P<date>\d{8,17}) (?P<content_type>.*?)"
)
_VERSION_2_FIELDS = (
    rb" (?P<result_code>\d{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+"
)
_LENGTH_FIELD = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_SHARED_FIELDS + _LENGTH_FIELD),
    2: re.compile(_SHARED_FIELDS + _VERSION_2_FIELDS + _LENGTH_FIELD),
}

_RECORD_SCHEMA = (
    "offset long, version int, url string, ip string, date string, content_type string, result_code string,"
    " checksum string, location string, http_header binary, payload binary"
)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped ARC files at ``path`` into one row per record, including ``filedesc://`` records.

    Each row has the ``file``, the uncompressed byte ``offset``, the ``version``, the raw header fields
    (null for ``-``), and the content as ``http_header`` and ``payload``. Concatenated files are supported,
    even with mixed versions. Corrupt records are reported in ``problem`` and never fail the job:

    - ``unreadable header``: consecutive lines that do not parse as a header produce one row without content.
      Parsing resumes at the next valid header.
    - ``truncated``: the file ended before the declared length; the partial content is returned.
    - ``wrong length``: no newline follows the declared length.
    """
    return read_records(spark, path, parse_arc, _RECORD_SCHEMA)


def parse_arc(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of one uncompressed ARC file."""
    version, position, is_resyncing = 1, 0, False
    while line := stream.readline():
        offset, position = position, position + len(line)
        is_filedesc = line.startswith(b"filedesc://")
        header = _HEADER_PATTERNS[1 if is_filedesc else version].fullmatch(line)
        if not header:
            if line.strip() and not is_resyncing:
                is_resyncing = True
                yield {
                    "offset": offset,
                    "version": version,
                    "problem": "unreadable header",
                }
            continue

        length = int(header["length"])
        is_resyncing = False
        block = read_block(stream, length)
        if is_filedesc:
            version = 2 if block.startswith(b"2 ") else 1
            header = _HEADER_PATTERNS[version].fullmatch(line) or header
        # Writers differ on whether the filedesc record's length includes the trailing newline.
        terminator = b"" if is_filedesc else stream.read(1)
        position += len(block) + len(terminator)

        fields = {
            name: _decode_header_field(value)
            for name, value in header.groupdict().items()
            if name != "length"
        }
        problem = (
            "truncated"
            if len(block) < length
            else "wrong length" if terminator.strip(b"\r\n") else None
        )
        content = dict(zip(("http_header", "payload"), split_http_response(block)))
        yield fields | content | {
            "offset": offset,
            "version": version,
            "problem": problem,
        }


def _decode_header_field(value: bytes) -> str | None:
    """Decode a header field, percent-encoding bytes outside printable ASCII. Return None for ``-``."""
    return (
        None
        if value == b"-"
        else re.sub(rb"[^ -~]", lambda match: b"%%%02X" % match[0][0], value).decode()
    )
