"""Valid JSON is preserved regardless of nesting depth or key length. All requests and credentials are synthetic."""

import pytest
from pyspark.sql.functions import array, col

from leadflow.functions import json_deep, json_text, json_tree
from leadflow.queries import queue, submissions, tokens
from leadflow.reports import lead_flow
from tests.support import documents, made_up
from tests.support.made_up import KEY, NOW
from tests.support.rows import evaluate

LONG_NAME = "n" * 60_000
DEEPLY_NESTED_JSON = '{"a":' * 5000 + "1.50" + "}" * 5000
JSON_MEMBERS = [f'"{LONG_NAME}":1', f'"Val":{DEEPLY_NESTED_JSON}']
LEADS = [
    f'{{"Id":{{"Source":"s","Sequence":{seq}}},{member}}}'
    for seq, member in enumerate(JSON_MEMBERS)
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    headers = [
        {"name": "AuthorizationToken", "value": documents.make_token("a", "1.50")},
        {
            "name": "AuthorizationId",
            "value": documents.encrypt_header(b"a", KEY, bytes(16)),
        },
    ]
    requests = [
        f'{{"ip":"b","IP":"c",{member},"ip":"a","timestamp":1.50}}'
        for member in JSON_MEMBERS
    ]
    requests += [
        f'{{"ip":{DEEPLY_NESTED_JSON},"timestamp":"t"}}',
        f'{{"{"n" * 50_000}":1,"ip":"d","timestamp":"t"}}',
    ]
    envelopes = [
        f'{{{member},"LeadData":{lead},"RequestId":"r"}}'
        for member, lead in zip(JSON_MEMBERS, LEADS)
    ]
    envelopes += [envelopes[1][:-1], f'{{{JSON_MEMBERS[1]},"RequestId":"r"}}']
    envelopes += [
        f"[{DEEPLY_NESTED_JSON}]",
        f'{{"LeadData":[{DEEPLY_NESTED_JSON}],"RequestId":1}}',
    ]
    metadata = {
        "record_partition": 0,
        "topic": "dead-letters",
        "record_ts": NOW,
        "record_ts_type": 0,
    }
    tables = {
        "auth_requests": [
            {"seq": seq, "received_at": NOW, "body": body}
            for seq, body in enumerate(requests)
        ],
        "lead_submissions": [
            {
                "seq": seq,
                "received_at": NOW,
                "headers": headers,
                "body": body.replace(":", ": "),
            }
            for seq, body in enumerate([*LEADS, LEADS[1] + "}"])
        ],
        "dead_letters": [
            {**metadata, "record_offset": offset, "record_value": text.encode()}
            for offset, text in enumerate(envelopes)
        ],
    }
    return made_up.write_recording(tmp_path_factory.mktemp("unusual"), tables)


def test_bodies_are_normalized(spark, data_dir):
    expected = [(0, True, LEADS[0]), (1, True, LEADS[1]), (2, False, "null")]
    assert (
        sorted(submissions.normalize_lead_json(spark, data_dir).collect()) == expected
    )


def test_bodies_are_converted_to_xml(spark, data_dir):
    long_key_xml, nested_xml, error_xml = (
        row.lead_xml
        for row in sorted(submissions.leads_to_xml(spark, data_dir).collect())
    )
    assert long_key_xml.endswith(f"<{LONG_NAME}>1</{LONG_NAME}></root>")
    assert nested_xml.endswith(f"<Val>{'<a>' * 5000}1.50{'</a>' * 5000}</Val></root>")
    assert error_xml == "<error>Invalid lead</error>"


def test_failed_leads_are_queued_intact_and_registered_in_ledger(spark, data_dir):
    queued_rows = sorted(submissions.dead_letter_publish(spark, data_dir).collect())
    assert [row.lead_json for row in queued_rows] == [*LEADS, "null"]
    registered_df = submissions.intake_to_ledger(spark, data_dir).select(
        "seq", "lead_sequence", "lead_val"
    )
    assert sorted(registered_df.collect()) == [
        (0, "0", None),
        (1, "1", DEEPLY_NESTED_JSON),
    ]


def test_envelopes_are_parsed_or_quarantined_with_correct_reason(spark, data_dir):
    valid_df = queue.valid_envelopes(spark, data_dir).select(
        "record_offset", "lead_source", "lead_val"
    )
    assert sorted(valid_df.collect()) == [(0, "s", None), (1, "s", DEEPLY_NESTED_JSON)]
    invalid_df = queue.envelope_quarantine(spark, data_dir).select(
        "record_offset", "reason"
    )
    assert sorted(invalid_df.collect()) == [
        (2, "malformed"),
        (3, "no_lead"),
        (4, "not_object"),
        (5, "lead_not_object"),
    ]


def test_token_request_validation_ignores_extra_fields(spark, data_dir):
    validated_df = tokens.validate_auth_requests(spark, data_dir).orderBy("seq")
    responses = validated_df.select("http_status", "ip", "client_timestamp").collect()
    assert responses == [
        (200, "a", "1.50"),
        (200, "a", "1.50"),
        (400, None, None),
        (200, "d", "t"),
    ]


def test_schema_profile_lists_full_paths_at_any_depth(spark, data_dir):
    profile_df = submissions.lead_schema_profile(spark, data_dir).filter(
        col("json_path").startswith("$.Val")
    )
    actual = profile_df.select(
        "json_path", "json_type", "occurrences", "submissions"
    ).collect()
    expected = [
        ("$.Val" + ".a" * depth, "object" if depth < 5000 else "number", 1, 1)
        for depth in range(5001)
    ]
    assert len(actual) == len(expected)
    assert sorted(actual) == expected


def test_colliding_json_paths_count_submission_once(spark):
    body = '{"a.b":1,"a":{"b":2},"c[]":3,"c":[4,5],"d.e":null,"":true}'
    bodies_df = spark.createDataFrame(
        [(0, NOW, body)], "seq long, received_at timestamp, body string"
    )
    actual = (
        lead_flow.schema_profile(bodies_df)
        .select("json_path", "occurrences", "submissions")
        .collect()
    )
    occurrences = {
        "$": 1,
        "$.": 1,
        "$.a": 1,
        "$.a.b": 2,
        "$.c": 1,
        "$.c[]": 3,
        "$.d.e": 1,
    }
    assert sorted(actual) == [(*entry, 1) for entry in occurrences.items()]


def test_xml_conversion_and_shape_handle_extreme_nesting(spark):
    body = '{"a":' + "[" * 100_000 + "]" * 100_000 + "}"
    xml, shape = evaluate(
        spark,
        lambda json_col: array(
            json_tree.object_to_xml(json_col, "root"), json_tree.shape(json_col)
        ),
        [body],
    )[0]
    assert xml == "<root>" + "<a>" * 99_998 + "<a />" + "</a>" * 99_998 + "</root>"
    assert len(shape) < 10_000


def test_ordinary_documents_are_parsed_in_jvm_without_python_fallback(
    spark, monkeypatch
):
    monkeypatch.setattr(json_deep, "parse", lambda text: 1 / 0)
    texts = ['{"a":1}', '{"a":', None, '{"a":"' + "x" * 100_000 + '"}']
    assert evaluate(spark, json_text.normalize, texts) == [
        texts[0],
        None,
        None,
        texts[3],
    ]
    null_flags = evaluate(
        spark,
        lambda json_col: json_text.parse_json_object(json_col, "a string").isNull(),
        texts,
    )
    assert null_flags == [False, True, True, False]
    with pytest.raises(Exception, match="ZeroDivisionError"):
        evaluate(spark, json_text.is_json, [DEEPLY_NESTED_JSON])
