"""Tests for the column functions using hand-picked and fuzzed inputs. All values are synthetic."""

import json
import random
import uuid
from datetime import UTC, date, datetime
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import StructType

from leadflow.functions import (
    clock,
    crypto,
    http_fields,
    json_deep,
    json_text,
    json_tree,
    text,
)
from leadflow.functions.xml_text import to_typed_xml
from leadflow.operators.tokens import validate_requests
from leadflow.sources.schemas import AUTH_REQUESTS_SCHEMA
from tests.support import aes, documents
from tests.support.documents import INVALID
from tests.support.made_up import (
    KEY,
    NEXT_KEY,
    INVALID_JSON,
    NOW,
    EDGE_CASE_LEADS,
    NON_OBJECT_JSON,
    QUERY_STRINGS,
)
from tests.support.rows import evaluate

HEADERS_TYPE = "array<struct<name: string, value: string>>"


def mutate_texts(texts: list[str], alphabet: str, count: int = 3000) -> list[str]:
    """Return random samples of ``texts``, each with up to one character inserted, replaced or removed."""
    rng = random.Random(7)
    mutated = []
    for original in rng.choices([s for s in texts if s and len(s) < 500], k=count):
        pos = rng.randrange(len(original) + 1)
        mutated.append(
            original[:pos]
            + rng.choice(["", *alphabet])
            + original[pos + rng.randrange(2) :]
        )
    return mutated


def has_whole_characters(document: str) -> bool:
    value = documents.parse(document)
    return value is INVALID or not any(
        0xD800 <= ord(char) < 0xE000 for char in documents.compact(value)
    )


def test_json_validation_and_normalization_match_strict_parser(spark):
    texts = INVALID_JSON + NON_OBJECT_JSON + EDGE_CASE_LEADS
    texts += filter(
        has_whole_characters, mutate_texts(texts, ' \t\n,:"{}[]\\/0-+.Eu\x00\x85')
    )
    expected = [
        None if (value := documents.parse(doc)) is INVALID else documents.compact(value)
        for doc in texts
    ]
    assert evaluate(spark, json_text.is_json, texts) == [
        doc is not None for doc in expected
    ]
    assert evaluate(spark, json_text.normalize, texts) == expected
    assert evaluate(spark, json_text.normalize, expected) == expected
    assert [shape is None for shape in evaluate(spark, json_tree.shape, texts)] == [
        doc is None for doc in expected
    ]


def test_every_character_is_escaped_canonically(spark):
    characters = [
        *map(chr, range(0x100)),
        *map(chr, (0x2028, 0x2029, 0xFEFF, 0x1F600)),
        "[x]",
        "null",
        "",
    ]
    expected = [documents.compact(value) for value in characters]
    assert evaluate(spark, json_text.quote, characters) == expected
    unicode_escaped = [
        '"' + "".join(f"\\u{ord(char):04X}" for char in value) + '"'
        for value in characters[:0x103]
    ]
    assert evaluate(spark, json_text.normalize, unicode_escaped) == expected[:0x103]


def test_token_request_validation_matches_with_and_without_parser(spark):
    bodies = mutate_texts(
        ['{"ip":"10.0.0.1","timestamp":"t"}', '{"ip": "a", "timestamp": 1.50}'],
        ' \t\n"\\,{}IP0n',
    )
    requests_df = spark.createDataFrame(
        [(seq, NOW, body) for seq, body in enumerate(bodies)], AUTH_REQUESTS_SCHEMA
    )
    validated_df = (
        validate_requests(requests_df)
        .orderBy("seq")
        .select("http_status", "ip", "client_timestamp")
    )
    assert list(map(tuple, validated_df.collect())) == [
        documents.token_request(body) for body in bodies
    ]


XML_CASES = {
    '{"Id":{"Source":null,"Name":""},"Val":"a<b>&c"}': (
        "<root><Id><Source /><Name></Name></Id><Val>a&lt;b&gt;&amp;c</Val></root>"
    ),
    '{"z":1.50,"a":[1,2]}': "<root><z>1.50</z><a>1</a><a>2</a></root>",
    '{"a":[[1],[]],"none":[]}': "<root><a><a>1</a></a><a /></root>",
    '{"p":{"#text":"\\"t\\"","@k":"\\"v\\""}}': '<root><p k="&quot;v&quot;">"t"</p></root>',
    '{"a b":true,"1st":false}': "<root><a_x0020_b>true</a_x0020_b><_x0031_st>false</_x0031_st></root>",
    "{}": "<root />",
    "[1]": None,
    "null": None,
}


def test_converts_json_objects_to_xml(spark):
    assert evaluate(
        spark, lambda body: json_tree.object_to_xml(body, "root"), [*XML_CASES]
    ) == [*XML_CASES.values()]


def test_pathological_bodies_do_not_fail_job(spark):
    bodies = ['{"":1,"a:b":2,"#c":3,"@":4,"?x":5}', '{"a":"\\ud800"}', '{"a":1,"a":2}']
    bodies.append('{"a":' * 9000 + "1" + "}" * 9000)
    converted = evaluate(
        spark, lambda body: json_tree.object_to_xml(body, "root"), bodies
    )
    assert [ElementTree.fromstring(doc).tag for doc in converted] == ["root"] * 4
    assert converted[-1] == "<root>" + "<a>" * 9000 + "1" + "</a>" * 9000 + "</root>"
    assert None not in evaluate(spark, json_text.normalize, bodies)


def test_iterative_parser_matches_strict_parser():
    texts = [
        doc
        for doc in INVALID_JSON + NON_OBJECT_JSON + EDGE_CASE_LEADS
        if doc is not None
    ]
    for doc in texts + mutate_texts(
        texts, ' \t\n,:"{}[]\\/0-+.Eu\x00\x85\u0663', 20_000
    ):
        if (expected := documents.parse(doc)) is INVALID:
            with pytest.raises(ValueError):
                json_deep.parse(doc)
        else:
            assert (
                json_deep.parse(doc)
                == expected
                == documents.parse(json_deep.to_compact_json(json_deep.parse(doc)))
            )


def test_typed_xml_matches_schemaless_conversion(spark):
    schema = StructType.fromDDL(
        "`a b` string, tags array<string>, rows array<array<int>>, inner struct<ok: boolean>"
    )
    leads = [
        {
            "a b": '<&>"',
            "tags": ["x", None, ""],
            "rows": [[1, 2], [], None],
            "inner": {"ok": True},
        },
        {"a b": None, "tags": [], "rows": None, "inner": None},
    ]
    bodies = [json.dumps(lead) for lead in leads]
    rendered = evaluate(
        spark,
        lambda body: to_typed_xml(from_json(body, schema), schema, "root"),
        bodies,
    )
    assert rendered == [documents.to_xml("root", lead) for lead in leads]


@pytest.mark.parametrize("name", ["retryJob", "a b", "100%", "x+y.z"])
def test_query_flag_matches_decoded_query_string(spark, name):
    variants = [
        "a+b=true",
        "a%20B=true",
        "100%=true",
        "100%25=true",
        "x%2by.z=true",
        "x+y.z=true",
        "x%2Byaz=true",
    ]
    queries = [
        None,
        *QUERY_STRINGS,
        *variants,
        *mutate_texts(QUERY_STRINGS + variants, "&=%+ 2jJ", 1000),
    ]
    flags = evaluate(
        spark, lambda query: http_fields.has_query_flag(query, name), queries
    )
    assert flags == [documents.has_flag(query, name) for query in queries]
    assert any(flags)


def test_replaces_only_first_matching_header(spark):
    headers = [[("other", "1"), None, ("ID", "2"), ("id", "3")], [("other", "1")], None]
    new_value = lit("new")
    replaced = evaluate(
        spark,
        lambda col: http_fields.replace_first_header(col, "Id", new_value),
        headers,
        HEADERS_TYPE,
    )
    assert replaced == [
        [("other", "1"), None, ("ID", "new"), ("id", "3")],
        [("other", "1")],
        None,
    ]


def test_trim_removes_exactly_unicode_whitespace(spark):
    padded = [f"{chr(code_point)}x{chr(code_point)}" for code_point in range(1, 0x3100)]
    assert evaluate(spark, text.trim_white_space, padded) == [
        documents.trim(value) for value in padded
    ]


def test_reference_aes_matches_published_test_vector():
    ciphertext = aes.encrypt(
        bytes(range(32)), bytes(16), bytes.fromhex("00112233445566778899aabbccddeeff")
    )
    assert ciphertext[:16].hex() == "8ea2b7ca516745bfeafc49904b496089"


def test_decrypts_only_well_formed_client_ids(spark):
    valid_ids = [
        documents.encrypt_header(b"x" * size, KEY, bytes(range(16)))
        for size in (0, 11, 16, 40, 100)
    ]
    short_iv = "AAECAwQFBgc=:CAkKCwwNDg+N0CwpKEp5/aTwYSoXYK4D"
    headers = [
        None,
        "",
        "no-colon",
        "a:b:c",
        "!!:!!",
        short_iv,
        *valid_ids,
        *mutate_texts(valid_ids, "=:A \n-\xe9", 1000),
    ]
    decrypted = evaluate(
        spark, lambda header: crypto.decrypt_client_id(header, KEY), headers
    )
    assert decrypted == [documents.decrypt_header(header, KEY) for header in headers]
    reencrypted = evaluate(
        spark, lambda header: crypto.reencrypt_client_id(header, KEY, NEXT_KEY), headers
    )
    assert [
        documents.decrypt_header(header, NEXT_KEY) for header in reencrypted
    ] == decrypted


def test_rejects_invalid_key_length(spark):
    with pytest.raises(ValueError, match="32 bytes"):
        crypto.decrypt_client_id(lit(""), KEY[:16])


def test_generate_token_matches_known_value(spark):
    tokens = evaluate(
        spark,
        lambda ip: crypto.generate_token(ip, lit("2024-01-01T00:00:00Z")),
        ["192.168.1.1"],
    )
    assert tokens == ["5sPIQk7Uu+A5y2hUZ+CvIx0Vhtz4VNVQMQMFLUE/F10="]


def test_name_based_uuid_matches_uuid5(spark):
    names = [f"name-{i}" for i in range(100)]
    actual = evaluate(
        spark, lambda name: crypto.name_based_uuid(uuid.NAMESPACE_DNS, name), names
    )
    assert actual == [str(uuid.uuid5(uuid.NAMESPACE_DNS, name)) for name in names]


def test_clock_functions_ignore_session_timezone(spark):
    before_dst_change = datetime(2024, 3, 10, 1, tzinfo=UTC)
    timestamps = [before_dst_change, datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)]
    assert evaluate(spark, clock.utc_date, timestamps, "timestamp") == [
        date(2024, 3, 10),
        date(1969, 12, 31),
    ]

    def count_hours_in_day(ts):
        return clock.whole_units_between(
            ts, clock.add_duration(ts, clock.DAY), clock.HOUR
        )

    assert evaluate(spark, count_hours_in_day, timestamps, "timestamp") == [24, 24]
