"""Small test datasets. All addresses, leads, keys and malformed strings here are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import documents

NOW = datetime(2024, 2, 1, tzinfo=UTC)
KEY = b"0123456789abcdef0123456789abcdef"
NEXT_KEY = b"fedcba9876543210fedcba9876543210"

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_BYTES = pa.binary()
_TIME = pa.timestamp("us", "UTC")
_RESPONSE_FIELDS = {
    "status_code": _INT,
    "body": _TEXT,
    "error_kind": _TEXT,
    "elapsed_ms": _INT,
}
SCHEMAS = {
    "auth_requests": {"seq": _LONG, "received_at": _TIME, "body": _TEXT},
    "lead_submissions": {
        "seq": _LONG,
        "received_at": _TIME,
        "remote_addr": _TEXT,
        "query_string": _TEXT,
        "headers": pa.list_(pa.struct({"name": _TEXT, "value": _TEXT})),
        "body": _TEXT,
    },
    "delivery_results": {
        "seq": _LONG,
        "finished_at": _TIME,
        **_RESPONSE_FIELDS,
        "queue_error": _TEXT,
    },
    "dead_letters": {
        "record_offset": _LONG,
        "record_partition": _INT,
        "topic": _TEXT,
        "record_key": _BYTES,
        "record_value": _BYTES,
        "record_ts": _TIME,
        "record_ts_type": _INT,
    },
    "retry_ledger": {
        "request_id": _TEXT,
        "retry_count": _INT,
        "last_retry_status": _TEXT,
        "last_response": _TEXT,
        "create_ts": _TIME,
        "updated_ts": _TIME,
    },
    "retry_responses": {
        "call_id": _LONG,
        "request_id": _TEXT,
        "attempt": _INT,
        "responded_at": _TIME,
        **_RESPONSE_FIELDS,
    },
}

INVALID_JSON = [
    None,
    "",
    " \t\r\n",
    "{",
    '{"a":1',
    '{"a":1}}',
    '{"a":1} x',
    '{"a":1},{"b":2}',
    "1,2",
    "1]",
    '{"a":1,}',
    "[1,]",
    "{'a':1}",
    "{a:1}",
    '{"a":01}',
    '{"a":+1}',
    '{"a":1.}',
    '{"a":.5}',
    '{"a":NaN}',
    '{"a":-Infinity}',
    '{"a":tru}',
    '{"a":"tab\there"}',
    r'{"a":"\q"}',
    r'{"a":"\u12"}',
    '{"a":1}//c',
    '\ufeff{"a":1}',
    '\xa0{"a":1}',
    "a=1&b=2",
    '{"a":[1}',
    '{"a" 1}',
    "nul",
    '"open',
]

NON_OBJECT_JSON = [
    "null",
    " null\n",
    "true",
    "-0",
    "1.50E+3",
    '"text"',
    r'"{\"a\":1}"',
    "[]",
    '[{"Val":1}, 2]',
    '""',
]

EDGE_CASE_LEADS = [
    "{}",
    ' {\r\n\t"Id" : { } , "Val" : "a  b" } ',
    '{"Id":null,"Val":null}',
    '{"Id":"7","Val":{"a": [1, true]}}',
    '{"Id":[{"Source":"s"}],"Val":[ ]}',
    '{"id":{"source":"s","sequence":"1"},"val":"v"}',
    '{"Id":{"Source":"","Sequence":"","Name":"","Region":null},"Val":""}',
    '{"Val":false,"Id":{"Sequence":1,"Source":"web"}}',
    r'{"Id":{"Source":"web","Sequence":"1"},"caf\u00e9":"\uD83D\ude00 \u2028\u0085\u001F\u0022\u005c\/"}',
    r'{"Val":"back\\u0041slash \\\/ \"q\" \b\f\n\r\t \u000A\u000b\u007f <&>]]> [x]"}',
    '{"Val":"\u2028\u2029\x85 e\u0301 \U0001f600"}',
    '{"n":[1.50,-0,1E5,0.10e-2,123456789012345678901234567890],"when":"2024-01-01T00:00:00.000+02:00"}',
    '{"a":[[1,2],[],[[3]],null,{"b":[]}],"e":[],"o":{},"s":""}',
    '{"p":{"#text":"t<","@k":"a \\"b\\" & <c>","@n":1.0,"@z":null,"q":1},"@top":true,"r":{"#text":""}}',
    '{"@o":{"x":1},"@l":[1],"a b":1,"2nd":2,"x/y":3,"u.v-w":4,"Stra\xdfe":5,"-a":6,"t":{"#text":null}}',
    '{"a.b":1,"a":{"b":"same path"},"a[]":null}',
    json.dumps(
        {
            "Id": {"Source": "long", "Sequence": "1"},
            "Val": 'many "words" \\ \xe9 ' * 4000,
        }
    ),
]

QUERY_STRINGS = [
    "",
    "retryJob=true",
    "RETRYJOB=TrUe",
    "a=%&retry%4aob=%54rue&",
    "retryJob=true&retryJob",
    "&retryJob=true",
    "retryJob=true&retryjob=no",
    "retryJob=true+",
    "retryJob==true",
    "retryJob",
    "xretryJob=true",
    "retryJob%3Dtrue",
    "a=retryJob=true",
    "retryJob=true\n",
    "retryJob=%zz",
    "retryJob=true;a=1",
    "?retryJob=true",
    "a%26retryJob=true",
]

_TOKEN_BODIES = [
    '{"IP":"\\u00a0%s\\u2003\\n", "TimeStamp":"t"}',
    '{"ip":"other","timestamp":"t","ip":"%s"}',
    '{"ip":["x"],"Ip":"%s","timestamp":1704067200.50}',
    '{"page":{"ip":"inner"},"\\u0069p":"%s","timestamp":true}',
    '{"ip":"%s","timestamp":" "}',
    '{"ip":"%s","timestamp":"{\\"a\\": 1} \\\\"}',
    '{"ip":"%s","timestamp":-1E3}',
    '{"ip":"%s","timestamp":""}',
    '{"ip":"%s","timestamp":{}}',
    '{"ip":"%s","timestamp":"t","IP":null}',
    '{"\u0130p":"%s","timestamp":"t"}',
    '{"ip":"%s","timestamp":"t"} x',
    '{"ip":" \\t","timestamp":"%s"}',
    '{"ip":10.50,"timestamp":"%s"}',
]

_RETRY_BODIES = [
    '{"message":"Lead received"}',
    '{"status":"empty","message":"none"}',
    '{"status":"Empty"}',
    '{"Message":"x"}',
    '{"status": 7, "message": {"a": [1, null]}}',
    '{"status":null,"message":null}',
    '{"message":""}',
    '{"error": "x"}',
    r' "Status code: 422, Response: \"bad\" \u00e9" ',
    '"message" x',
    "<html>down</html>",
    "[]",
    "12",
    '""',
    "",
    None,
    '{"status":"empty"} x',
    json.dumps({"message": "\U0001f600" * 1200}),
]

_FAILURES = [
    (200, "stored", None),
    (204, None, None),
    (422, "field 12 of 345", None),
    (422, "field 6 of 7", None),
    (400, "", None),
    (503, 'say "busy"\n\x0b\u2028', None),
    (None, None, None),
    (None, "slow", "timeout"),
    (100, "cut", "transport"),
    (200, "cut", "transport"),
    (None, "no route", "transport"),
    (100, "[boom]", "other"),
    (None, None, "Timeout"),
    (100, "x", ""),
]

_IPS = [
    "10.0.0.1",
    "10.0.0.2",
    "10.0.0.10",
    "::A",
    "::a",
    "a",
    "a-b",
    "\uff5e",
    "\U0001f600",
    "\x1fz",
    "10.50",
]


def write_table(path: Path | str, table_name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the schema for ``table_name``. Omitted columns are written as null."""
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), path)


def write_recording(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def make_envelope(request_id, lead: str = '{"Val":"v"}') -> bytes:
    return f'{{"LeadData":{lead},"RequestId":{json.dumps(request_id)}}}'.encode()


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate six tables with ties, boundary and malformed values, duplicates, and skew toward each key's first value."""
    generator = _EdgeCaseRowGenerator(seed)
    auth_requests = [generator.token_request(seq) for seq in range(260)]
    submissions = [generator.submission(seq, auth_requests) for seq in range(900)]
    request_ids = [
        "",
        "r",
        "R",
        "r ",
        "7",
        "true",
        "\uff5e",
        "\U0001f600",
        *(f"id-{i}" for i in range(90)),
    ]
    return {
        "auth_requests": generator.shipped(auth_requests),
        "lead_submissions": generator.shipped(submissions[10:]),
        "delivery_results": generator.shipped(
            [generator.result(row) for row in submissions[:-30]]
        ),
        "dead_letters": generator.queue(request_ids[:80]),
        "retry_ledger": [
            generator.ledger_row(request_id)
            for request_id in request_ids[:3] + request_ids[30:]
        ],
        "retry_responses": generator.shipped(
            [generator.retry_response(call_id, request_ids) for call_id in range(500)]
        ),
    }


class _EdgeCaseRowGenerator(random.Random):
    def hot(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def instant(self) -> datetime:
        """Sample a timestamp from a coarse grid so ties, exact expiries and bursts are common; some get 1 us of jitter."""
        hours = self.choice([*range(-192, 30, 6), -500])
        return NOW + timedelta(
            hours=hours,
            minutes=self.hot([0, 0, 5, 61]),
            microseconds=self.hot([0, 0, 1, -1]),
        )

    def shipped(self, rows: list[dict]) -> list[dict]:
        rows = rows + [self.hot(rows) for _ in range(len(rows) // 3)]
        return self.sample(rows, len(rows))

    def lead(self) -> str | None:
        if self.random() < 0.3:
            return self.choice(
                self.choice(
                    [INVALID_JSON, NON_OBJECT_JSON, EDGE_CASE_LEADS, EDGE_CASE_LEADS]
                )
            )
        lead_key = {
            "Sequence": self.hot(["1", 1, *range(2, 60)]),
            "Source": self.hot(["web", "Web", "web ", None]),
        }
        return json.dumps(
            {
                "Id": {**lead_key, "Name": self.hot(["n", None])},
                "Val": self.hot(["v", "<w>", None]),
            }
        )

    def token_request(self, seq: int) -> dict:
        ip = self.hot(_IPS)
        # The tokens of clients "a" and "a-b" collide; other clients often regenerate an earlier token.
        timestamp = {"a": "b-c", "a-b": "c"}.get(ip) or self.hot(
            ["stuck", "stuck", str(seq)]
        )
        bodies = [
            json.dumps({"ip": ip, "timestamp": timestamp}),
            self.choice(_TOKEN_BODIES) % ip,
            self.lead(),
        ]
        return {
            "seq": seq,
            "received_at": self.instant(),
            "body": self.choices(bodies, [6, 3, 1])[0],
        }

    def submission(self, seq: int, auth_requests: list[dict]) -> dict:
        request = self.choice(auth_requests)
        _, ip, timestamp = documents.token_request(request["body"])
        token = (
            documents.make_token(ip, timestamp)
            if ip
            else self.choice(["forged", "", None])
        )
        claimed_ip = (
            ip
            if ip and self.random() < 0.9
            else self.choice([*_IPS, f" {ip}\u3000", " ", "", "x" * 70])
        )
        auth_id = documents.encrypt_header(
            self.hot([claimed_ip.encode()] * 20 + [b"\xff\xe2\x82"]),
            KEY,
            bytes([seq % 3]) * 16,
        )
        malformed_ids = [
            auth_id.replace("=", ""),
            auth_id + ":",
            auth_id[:25],
            f" {auth_id}",
            auth_id + "\n",
            auth_id[:-8],
        ]
        malformed_ids += ["", None]
        headers = [
            {
                "name": self.hot(["AuthorizationToken", "AUTHORIZATIONTOKEN"]),
                "value": token,
            },
            {
                "name": "authorizationid",
                "value": (
                    auth_id if self.random() < 0.92 else self.choice(malformed_ids)
                ),
            },
        ]
        invalid_headers = [
            None,
            {"name": None},
            {"name": "AuthorizationTo\u212aen", "value": "x"},
            {"name": "AuthorizationId"},
        ]
        headers.insert(self.choice([0, 2, 2, 2]), self.choice(invalid_headers))
        return {
            "seq": seq,
            "received_at": self.hot(
                [request["received_at"], request["received_at"], self.instant(), NOW]
            ),
            "remote_addr": self.hot(
                ["gateway", "Gateway", "", None, f"peer-{seq % 9}"]
            ),
            "query_string": self.choice(QUERY_STRINGS) if self.random() < 0.4 else None,
            "headers": self.choices([headers, [], None], [30, 1, 1])[0],
            "body": self.lead(),
        }

    def result(self, submission: dict) -> dict:
        response = dict(zip(_RESPONSE_FIELDS, self.hot([(100, "", None), *_FAILURES])))
        response["elapsed_ms"] = self.hot([None, 0, 7, 2**31 - 1])
        delay = timedelta(seconds=self.hot([0, 10, 10.000001, -5, 3600, 400_000]))
        queue_error = self.choice([None, None, "", 'link "out"\n\x1e lost'])
        finished_at = submission["received_at"] + delay
        return {
            "seq": submission["seq"],
            "finished_at": finished_at,
            **response,
            "queue_error": queue_error,
        }

    def queue(self, request_ids: list[str]) -> list[dict]:
        values = [
            text if text is None else text.encode()
            for text in INVALID_JSON + NON_OBJECT_JSON
        ]
        values += [
            b"\x1f\x8b\xff",
            b"{}",
            b'{"leaddata":{},"requestid":"r"}',
            b'{"RequestId":"r"}',
            make_envelope(None),
        ]
        values += [
            make_envelope(7),
            make_envelope(True),
            make_envelope({"a": [1]}),
            make_envelope("r") + b" x",
            make_envelope("r")[:-1],
        ]
        values += [
            make_envelope(f"odd-{i}", lead)
            for i, lead in enumerate(EDGE_CASE_LEADS + NON_OBJECT_JSON)
        ]
        values += [
            make_envelope(self.hot(request_ids), self.lead() or "null")
            for _ in range(260)
        ]
        offsets = {0: 5, 1: 0, 2: 2**32 - 20, 11: 2**18 - 9}
        records = []
        for value in self.sample(values, len(values)):
            partition = self.hot(list(offsets))
            offsets[partition] += self.choices([1, 2, 2**18, 2**21], [20, 2, 1, 1])[0]
            metadata = {
                "record_partition": partition,
                "record_offset": offsets[partition],
                "topic": "dead-letters",
            }
            records.append(
                {
                    **metadata,
                    "record_value": value,
                    "record_ts": self.instant(),
                    "record_ts_type": 0,
                }
            )
        return self.sample(records, len(records))

    def ledger_row(self, request_id: str) -> dict:
        return {
            "request_id": request_id,
            "retry_count": self.choice(
                [0, 0, 1, 1, 2, 3, 3, 4, 4, 5, -1, None, 2**31 - 1]
            ),
            "last_retry_status": self.hot(
                ["Failure", "", "Success", "Empty", "success", "Success ", None]
            ),
            "last_response": self.choice(
                [
                    "",
                    None,
                    "200: Lead received",
                    'two\nlines "quoted" \u2028 \U0001f600',
                ]
            ),
            "create_ts": self.instant(),
            "updated_ts": self.instant(),
        }

    def retry_response(self, call_id: int, request_ids: list[str]) -> dict:
        return {
            "call_id": call_id,
            "request_id": self.hot([*request_ids, "unknown"]),
            "attempt": self.choice([0, 1, 1, 2, 2, 3, 4, 6]),
            "responded_at": self.instant(),
            "status_code": self.hot([200, 201, 500, 525, None]),
            "body": self.choice(_RETRY_BODIES),
            "error_kind": self.choices(
                [None, "timeout", "transport", ""], [12, 1, 1, 1]
            )[0],
        }
