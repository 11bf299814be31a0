"""Tests for length-based ARC parsing and ARC-to-WARC conversion. All crawl data is synthetic."""

import base64
import gzip
import hashlib
import io
import uuid
import zlib

from leadflow.llm import arc, archive_files, warc

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# Contains fake ARC and WARC headers that could be mistaken for record boundaries.
ADVERSARIAL_PAYLOAD = b"\xff\x00\nhttp://fake.invalid/ 192.0.2.9 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n"


def make_arc_record(
    version: int, url: str, date: str, block: bytes, content_type: str = "text/html"
) -> bytes:
    v2_fields = " 200 abc - 0 crawl.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_filedesc_record(version: int) -> bytes:
    return make_arc_record(
        version,
        "filedesc://crawl.arc",
        "19960923142103",
        b"%d 0 Test\nURL ...\n" % version,
        "text/plain",
    )


def parse_records(content: bytes, *fields: str) -> list[tuple]:
    return [
        tuple(map(record.get, fields)) for record in arc.parse_arc(io.BytesIO(content))
    ]


def gzip_members(content: bytes) -> list[bytes]:
    members = []
    while content:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(content))
        assert decompressor.eof
        content = decompressor.unused_data
    return members


def test_parses_arc_v1_and_v2_header_fields():
    page = (
        "http://a.invalid/a b",
        "199611041421",
        HTTP_HEADERS + ADVERSARIAL_PAYLOAD,
        "text/html; charset=x",
    )
    content = b"".join(
        make_filedesc_record(version) + make_arc_record(version, *page)
        for version in (2, 1)
    )
    assert parse_records(
        content,
        "version",
        "url",
        "content_type",
        "result_code",
        "location",
        "payload",
        "problem",
    )[1::2] == [
        (
            2,
            "http://a.invalid/a b",
            "text/html; charset=x",
            "200",
            None,
            ADVERSARIAL_PAYLOAD,
            None,
        ),
        (
            1,
            "http://a.invalid/a b",
            "text/html; charset=x",
            None,
            None,
            ADVERSARIAL_PAYLOAD,
            None,
        ),
    ]
    assert all(
        content.startswith(url.encode(), offset)
        for url, offset in parse_records(content, "url", "offset")
    )


def test_flags_corrupt_arc_records_and_continues_parsing():
    valid_record = make_arc_record(
        1, "http://a.invalid/", "19961104142103", b"0123456789"
    )
    content = (
        make_filedesc_record(1)
        + b"junk\nmore junk\n"
        + valid_record
        + valid_record.replace(b" 10\n", b" 4\n")
        + valid_record
        + valid_record[:-5]
    )
    expected_problems = [
        None,
        "unreadable header",
        None,
        "wrong length",
        "unreadable header",
        None,
        "truncated",
    ]
    assert parse_records(content, "problem") == [
        (problem,) for problem in expected_problems
    ]


def test_converts_arc_to_equivalent_warc_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    v1_records = [
        make_filedesc_record(1),
        make_arc_record(
            1,
            "http://later.invalid/",
            "20010101000000",
            HTTP_HEADERS + ADVERSARIAL_PAYLOAD,
        ),
        make_arc_record(
            1, "ftp://file.invalid/", "19971332000000", ADVERSARIAL_PAYLOAD
        ),
        make_arc_record(1, "http://small.invalid/1", "19970101000000", HTTP_HEADERS),
        make_arc_record(
            1,
            "http://cut.invalid/",
            "19970101000000",
            HTTP_HEADERS + ADVERSARIAL_PAYLOAD + b"lost",
        )[:-5],
    ]
    v2_records = [
        make_filedesc_record(2),
        make_arc_record(
            2,
            "http://earlier.invalid/a b",
            "199611041421",
            HTTP_HEADERS + ADVERSARIAL_PAYLOAD,
        ),
        make_arc_record(2, "http://small.invalid/2", "19970101000000", HTTP_HEADERS),
    ]
    (tmp_path / "arc/1.arc").write_bytes(b"".join(v1_records))
    (tmp_path / "arc/2.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
        + gzip.compress(ADVERSARIAL_PAYLOAD)[:12]
    )
    warc.convert_arc_to_warc(
        spark, str(tmp_path / "arc"), str(tmp_path / "warc"), min_revisit_bytes=1
    )

    rows = warc.with_originals(
        warc.read_warc(spark, str(tmp_path / "warc")), "url"
    ).collect()
    rows_by_url = {row.url: row for row in rows}
    assert {
        url: (row.record_type, row.date, row.payload, row.truncated)
        for url, row in rows_by_url.items()
        if url
    } == {
        "http://earlier.invalid/a%20b": (
            "response",
            "1996-11-04T14:21:00Z",
            ADVERSARIAL_PAYLOAD,
            None,
        ),
        "http://later.invalid/": ("revisit", "2001-01-01T00:00:00Z", b"", None),
        "ftp://file.invalid/": (
            "resource",
            "1970-01-01T00:00:00Z",
            ADVERSARIAL_PAYLOAD,
            None,
        ),
        "http://small.invalid/1": ("response", "1997-01-01T00:00:00Z", b"", None),
        "http://small.invalid/2": ("response", "1997-01-01T00:00:00Z", b"", None),
        "http://cut.invalid/": (
            "response",
            "1997-01-01T00:00:00Z",
            ADVERSARIAL_PAYLOAD,
            "unspecified",
        ),
    }
    revisit = rows_by_url["http://later.invalid/"]
    assert (
        revisit.original.url == revisit.refers_to_url == "http://earlier.invalid/a%20b"
    )
    assert revisit.http_header == HTTP_HEADERS
    assert (
        revisit.payload_digest
        == "sha1:"
        + base64.b32encode(hashlib.sha1(ADVERSARIAL_PAYLOAD).digest()).decode()
    )
    assert (
        revisit.record_id
        == f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'file:{tmp_path}/arc/1.arc#{len(v1_records[0])}').urn}>"
    )
    assert [row.problem for row in rows] == [None] * 8 and rows_by_url[
        None
    ].record_type == "warcinfo"

    members = [
        member
        for file in (tmp_path / "warc").glob("*.warc.gz")
        for member in gzip_members(file.read_bytes())
    ]
    assert len(members) == 8
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    assert (
        arc.read_arc(spark, str(tmp_path / "arc"))
        .filter("problem = 'damaged compression'")
        .count()
        == 1
    )


def test_writes_record_over_16_mib_without_truncation(spark, tmp_path):
    records_df = spark.range(2, numPartitions=1).selectExpr(
        "binary(repeat('x', int(17000000 * (1 - id) + 1)))"
    )
    archive_files.write_records(records_df, str(tmp_path / "out"), ".gz")
    (file,) = (tmp_path / "out").glob("*.gz")
    assert [len(member) for member in gzip_members(file.read_bytes()) if member] == [
        17_000_001,
        1,
    ]


def test_flags_corrupt_and_truncated_warc_records(spark, tmp_path):
    header = b"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Block-Digest: sha1:%b\r\nContent-Length: 4\r\n\r\n"
    header %= base64.b32encode(hashlib.sha1(b"good").digest())
    (tmp_path / "a.warc").write_bytes(
        header + b"good\r\n\r\njunk\r\n" + header + b"evil\r\n\r\n" + header + b"go"
    )
    problems = [row.problem for row in warc.read_warc(spark, str(tmp_path)).collect()]
    assert problems == [None, "unreadable header", "wrong digest", "truncated"]
