"""Expected results for every query with an exact result, computed row by row without Spark."""

import base64
import hashlib
import math
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, time, timedelta
from functools import cache, cached_property
from itertools import count, pairwise
from operator import itemgetter

import pyarrow.parquet as pq

from tests.support import documents
from tests.support.documents import INVALID, RawJsonNumber, compact, parse
from tests.support.made_up import KEY, NEXT_KEY, NOW

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
ACCEPTED_CODES = {100, *range(200, 300)}
TIMEOUT_RESPONSE = {
    "status_code": None,
    "body": None,
    "error_kind": "timeout",
    "queue_error": None,
}

arrival_key = itemgetter("received_at", "seq")
position_key = itemgetter("record_partition", "record_offset")
lead_key = itemgetter("lead_source", "lead_sequence")


def group_by(rows, key) -> dict:
    key = itemgetter(key) if isinstance(key, str) else key
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def group_by_lead(rows) -> dict:
    return group_by((row for row in rows if None not in lead_key(row)), lead_key)


def make_lead_row(lead: tuple, **columns) -> dict:
    return {"lead_source": lead[0], "lead_sequence": lead[1], **columns}


def non_null_values(rows, column: str) -> list:
    return [row[column] for row in rows if row[column] is not None]


def truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


def is_eligible(row: dict) -> bool:
    attempts = row["retry_count"]
    status = row["last_retry_status"]
    return attempts is not None and attempts < 4 and status not in (None, "Success")


def delivery_outcome(result: dict, success_codes=(100,)) -> dict:
    code = result["status_code"]
    error_kind = result["error_kind"]
    body = result["body"] or ""
    if error_kind == "timeout":
        code = 500
        body = "Timeout Exception on calling lead API"
    elif error_kind == "transport" or (error_kind is None and code is None):
        code = 500 if code is None else code
        body = "HttpRequest Exception on calling lead API"
    elif error_kind is not None:
        code = None
    delivered = code in success_codes
    detail = (
        ""
        if delivered
        else body if code is None else f"Status code: {code}, Response: {body}"
    )
    return {
        **result,
        "status_code": code,
        "response": body,
        "delivered": delivered,
        "detail": detail,
    }


def route_submission(
    verdict: str, result: dict, success_codes=(100,)
) -> tuple[str, int, str]:
    outcome = delivery_outcome(result, success_codes)
    if verdict == "missing_headers":
        return "rejected", 417, "Expected header values are missing"
    if verdict not in ("ok", "bypass"):
        return "rejected", 401, "Access Denied"
    if outcome["delivered"]:
        return "delivered", 200, "Lead received"
    if verdict == "bypass":
        return "retry_failed", 525, outcome["detail"]
    if result["queue_error"] is not None:
        prefix = (
            "Unknown error from API while writing the failure to eventhub with message "
        )
        return "queue_failed", 500, prefix + result["queue_error"]
    return "dead_lettered", 200, "Lead received"


def retry_outcome(response: dict) -> dict:
    code = response["status_code"]
    body = response["body"] or ""
    api_status = None
    message, value = body, parse(body)
    if response["error_kind"] == "timeout":
        code, message = 408, "Request timeout"
    elif response["error_kind"] is not None or code is None:
        code, message = 500, f"Request failed: {body}"
    elif isinstance(value, dict):
        api_status = RawJsonNumber(value.get("status"))
        if "message" in value:
            message = (
                value["message"]
                if type(value["message"]) is str
                else compact(value["message"])
            )
    elif type(value) is str:
        message = value
    status = (
        "Failure" if code != 200 else "Empty" if api_status == "empty" else "Success"
    )
    outcome = {
        "last_retry_status": status,
        "last_response": f"{code}: {message}"[:1000],
    }
    return {**response, "status_code": code, "api_status": api_status, **outcome}


def derive_leases(requests: list[dict], lifetime: timedelta = DAY) -> list[dict]:
    leases = []
    for ip, ip_requests in group_by(sorted(requests, key=arrival_key), "ip").items():
        lease = None
        for request in ip_requests:
            ts = request["received_at"]
            if lease is None or ts >= lease["expires_at"]:
                token = documents.make_token(ip, request["client_timestamp"])
                lease = {
                    "ip": ip,
                    "issued_at": ts,
                    "expires_at": ts + lifetime,
                    "token": token,
                    "served": [],
                }
                leases.append(lease)
            lease["served"].append(request["seq"])
    return [
        {**lease, "opened_by": lease["served"][0], "requests": len(lease["served"])}
        for lease in leases
    ]


class ByHand:
    """Expected query results, exposed as one public attribute per query. Rows may include extra columns."""

    def __init__(self, data_dir: str) -> None:
        def read_table(table: str, dedup_key: str | None = None) -> list[dict]:
            rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
            return (
                list({row[dedup_key]: row for row in rows}.values())
                if dedup_key
                else rows
            )

        self._auth = read_table("auth_requests", "seq")
        self._log = sorted(read_table("lead_submissions", "seq"), key=arrival_key)
        self._results = {row["seq"]: row for row in read_table("delivery_results")}
        self._records = sorted(read_table("dead_letters"), key=position_key)
        self._ledger = {row["request_id"]: row for row in read_table("retry_ledger")}
        self._responses = sorted(
            read_table("retry_responses"), key=itemgetter("call_id")
        )
        self._answers = {
            (row["request_id"], row["attempt"]): row for row in self._responses
        }

    # Tokens

    @cached_property
    def validate_auth_requests(self):
        messages = {200: None, 400: "Invalid JSON", 417: "IP and timestamp required"}
        rows = []
        for request in self._auth:
            status, ip, timestamp = documents.token_request(request["body"])
            keys = {
                "client_key": ip and f"fbsl-{ip}-token",
                "minted_token": ip and documents.make_token(ip, timestamp),
            }
            response = {"http_status": status, "message": messages[status]}
            rows.append(
                {**request, "ip": ip, "client_timestamp": timestamp, **response, **keys}
            )
        return rows

    @cached_property
    def valid_requests(self):
        return [request for request in self.validate_auth_requests if request["ip"]]

    @cached_property
    def token_leases(self):
        return derive_leases(self.valid_requests)

    @property
    def stream_token_leases(self):
        return self.token_leases

    @property
    def issue_tokens(self):
        lease_by_seq = {
            seq: lease for lease in self.token_leases for seq in lease["served"]
        }
        for request in self.validate_auth_requests:
            if lease := lease_by_seq.get(request["seq"]):
                outcome = "issued" if lease["opened_by"] == request["seq"] else "reused"
                response = {"token": lease["token"]}
            else:
                outcome = "refused"
                response = {"message": request["message"]}
            yield {
                **request,
                "outcome": outcome,
                "token": response.get("token"),
                "response_body": compact(response),
            }

    @property
    def active_tokens(self):
        active_leases = [
            lease
            for lease in self.token_leases
            if lease["issued_at"] <= NOW < lease["expires_at"]
        ]
        return [
            {**lease, "client_key": f"fbsl-{lease['ip']}-token"}
            for lease in active_leases
        ]

    @property
    def token_lifetime_comparison(self):
        for minutes in (30, 90, 360, 1440, 4320):
            sizes = non_null_values(
                derive_leases(self.valid_requests, timedelta(minutes=minutes)),
                "requests",
            )
            counts = {
                "leases": len(sizes),
                "reused": sum(sizes) - len(sizes),
                "single_use": sizes.count(1),
            }
            yield {
                "lifetime_minutes": minutes,
                **counts,
                "max_requests": max(sizes, default=0),
            }

    @property
    def live_lease_peaks(self):
        issued, expired = (
            Counter(non_null_values(self.token_leases, name))
            for name in ("issued_at", "expires_at")
        )
        midnights = {
            datetime.combine(ts.date(), time(), UTC) for ts in issued | expired
        }
        active = 0
        for day, timestamps in group_by(
            sorted({*issued, *expired, *midnights}), datetime.date
        ).items():
            active_counts = [
                active := active + issued[ts] - expired[ts] for ts in timestamps
            ]
            counts = {
                "issued": sum(issued[ts] for ts in timestamps),
                "expired": sum(expired[ts] for ts in timestamps),
            }
            peak = max(active_counts)
            yield {
                "lease_date": day,
                **counts,
                "peak_live": peak,
                "peak_at": timestamps[active_counts.index(peak)],
            }

    # Submissions

    @cached_property
    def submissions(self):
        """Return each submission with the columns derived from that row alone."""
        rows = []
        for row in self._log:
            token, auth_id = (
                documents.first_header(row["headers"], f"Authorization{suffix}")
                for suffix in ("Token", "Id")
            )
            decrypted = documents.decrypt_header(auth_id, KEY)
            value = parse(row["body"])
            plaintext = (
                None if decrypted is None else decrypted.decode(errors="replace")
            )
            derived_columns = {
                "is_retry": documents.has_flag(row["query_string"]),
                "auth_token": token,
                "auth_id": auth_id,
                "headers_present": bool(token and auth_id),
                "plain": decrypted,
                "plaintext": plaintext,
                "ip": documents.trim(plaintext) if plaintext else None,
                "value": value,
                "body_valid": value is not INVALID,
                "lead_json": "null" if value is INVALID else compact(value),
                "converted": isinstance(value, dict),
                "lead_xml": (
                    documents.to_xml("root", value)
                    if isinstance(value, dict)
                    else "<error>Invalid lead</error>"
                ),
                "received_date": row["received_at"].date(),
            }
            rows.append({**row, **derived_columns, **documents.lead_fields(value)})
        return rows

    submission_credentials = decrypt_client_ids = normalize_lead_json = leads_to_xml = (
        property(lambda self: self.submissions)
    )

    @property
    def request_log_ingest(self):
        for row in self._auth:
            null_columns = dict.fromkeys(
                ["remote_addr", "query_string", "header_count"]
            )
            yield {
                **row,
                **null_columns,
                "endpoint": "auth",
                "received_date": row["received_at"].date(),
            }
        for row in self.submissions:
            yield {
                **row,
                "endpoint": "lead",
                "header_count": None if row["headers"] is None else len(row["headers"]),
            }

    @property
    def client_id_rekey(self):
        for row in self.submissions:
            new_id = row["auth_id"]
            if row["plain"] is not None:
                new_id = (
                    new_id[:24]
                    + documents.encrypt_header(
                        row["plain"], NEXT_KEY, base64.b64decode(new_id[:24])
                    )[24:]
                )
            yield {**row, "rekeyed": row["plain"] is not None, "new_auth_id": new_id}

    @cached_property
    def auth_verdicts(self):
        leases = group_by(self.token_leases, "ip")
        rows = []
        for row in self.submissions:
            ip = row["ip"] if row["headers_present"] and not row["is_retry"] else None
            ts = row["received_at"]
            active_lease = next(
                (
                    lease
                    for lease in leases[ip]
                    if lease["issued_at"] <= ts < lease["expires_at"]
                ),
                {},
            )
            rules = {
                "bypass": row["is_retry"],
                "missing_headers": not row["headers_present"],
                "undecryptable": ip is None,
                "no_live_token": not active_lease,
                "token_mismatch": active_lease.get("token") != row["auth_token"],
                "ok": True,
            }
            verdict = next(name for name, applies in rules.items() if applies)
            rows.append(
                {
                    **row,
                    "ip": ip,
                    "verdict": verdict,
                    "lease_issued_at": active_lease.get("issued_at"),
                }
            )
        return rows

    @cached_property
    def process_submissions(self):
        rows = []
        for row in self.auth_verdicts:
            result = self._results.get(row["seq"], TIMEOUT_RESPONSE)
            route, status, message = route_submission(row["verdict"], result)
            body = compact(message if status == 525 else {"message": message})
            rows.append(
                {
                    **row,
                    "result": result,
                    "route": route,
                    "http_status": status,
                    "response_body": body,
                }
            )
        return rows

    def _on_route(self, *routes: str) -> list[dict]:
        return [row for row in self.process_submissions if row["route"] in routes]

    @property
    def stream_submissions(self):
        return [
            {**row, "queued_records": int(row["route"] == "dead_lettered")}
            for row in self.process_submissions
        ]

    @property
    def deliver_leads(self):
        # Dummy credentials for the sample dataset.
        auth_header = "Basic " + base64.b64encode(b"intake:test-only").decode()
        request_options = {
            "content_type": "application/xml",
            "auth_header": auth_header,
            "timeout_seconds": 10,
        }
        for row in self.process_submissions:
            if row["route"] != "rejected":
                call = {
                    "seq": row["seq"],
                    "request_body": row["lead_xml"],
                    "response_body": row["result"]["body"],
                }
                yield {**row["result"], **request_options, **call}

    @property
    def dead_letter_publish(self):
        for row in self._on_route("dead_lettered"):
            envelope = f'{{"LeadData":{row["lead_json"]},"RequestId":"{documents.request_id(row)}"}}'
            envelope_columns = {
                "envelope": envelope,
                "value_bytes": len(envelope.encode()),
            }
            yield {**row, "request_id": documents.request_id(row), **envelope_columns}

    @property
    def intake_to_ledger(self):
        return [
            {**row, **self._new_row(row["request_id"])}
            for row in self.dead_letter_publish
            if row["converted"]
        ]

    @property
    def intake_to_recovery(self):
        logged_retries = group_by_lead(
            row for row in self.process_submissions if row["verdict"] == "bypass"
        )
        for row in self.intake_to_ledger:
            results = [
                retry["result"] for retry in logged_retries.get(lead_key(row), [])
            ] + [TIMEOUT_RESPONSE] * 4
            responses = [
                route_submission("bypass", result)[1:] for result in results[:4]
            ]
            retry_count = next(
                (
                    attempt
                    for attempt, (status, _) in enumerate(responses, 1)
                    if status == 200
                ),
                4,
            )
            status, message = responses[retry_count - 1]
            id_fields = {
                name: row[f"lead_{name.lower()}"]
                for name in ("Sequence", "Source", "Name")
            }
            yield {
                **row,
                "retry_count": retry_count,
                "last_retry_status": "Success" if status == 200 else "Failure",
                "last_response": f"{status}: {message}"[:1000],
                "updated_ts": NOW + (retry_count - 1) * DAY,
                "retry_xml": documents.to_xml(
                    "root",
                    {
                        "Id": id_fields if row["has_id"] else None,
                        "Val": row["lead_val"],
                    },
                ),
            }

    @property
    def requeue_lost_leads(self):
        lost = self._on_route("queue_failed")
        handled = group_by_lead(self._on_route("delivered", "dead_lettered"))
        to_requeue = [
            lead_rows[-1]
            for lead, lead_rows in group_by_lead(lost).items()
            if lead not in handled
        ]
        to_requeue += [
            row for row in lost if None in lead_key(row) and row["converted"]
        ]
        return [{**row, "request_id": documents.request_id(row)} for row in to_requeue]

    @property
    def intake_funnel(self):
        groups = group_by(
            self.process_submissions,
            lambda row: (row["received_date"], row["lead_source"] or ""),
        )
        for (day, source), rows in groups.items():
            counts = Counter(
                non_null_values(rows, "route"),
                submissions=len(rows),
                retries=sum(non_null_values(rows, "is_retry")),
            )
            counts["authenticated_ips"] = len(
                {row["ip"] for row in rows if row["verdict"] == "ok"}
            )
            yield defaultdict(int, counts, received_date=day, lead_source=source)

    @property
    def success_code_impact(self):
        route_counts = Counter(
            (
                row["received_date"],
                row["route"],
                route_submission(row["verdict"], row["result"], ACCEPTED_CODES)[0],
            )
            for row in self.process_submissions
        )
        columns = ("received_date", "route_now", "route_with_2xx", "submissions")
        return [
            dict(zip(columns, (*group_key, total)))
            for group_key, total in route_counts.items()
        ]

    @cached_property
    def _taken_leads(self):
        sent = [row for row in self.process_submissions if row["route"] != "rejected"]
        completed = [row for row in sent if row["result"]["error_kind"] is None]
        leads = {}
        for lead, rows in group_by_lead(
            row for row in completed if row["result"]["status_code"] in ACCEPTED_CODES
        ).items():
            times = {
                "first_taken_at": rows[0]["received_at"],
                "last_taken_at": rows[-1]["received_at"],
            }
            leads[lead] = make_lead_row(
                lead,
                times_taken=len(rows),
                by_retry=sum(non_null_values(rows, "is_retry")),
                **times,
            )
        return leads

    @property
    def duplicate_deliveries(self):
        return [lead for lead in self._taken_leads.values() if lead["times_taken"] > 1]

    @property
    def needless_retries(self):
        return [
            {**row, **accepted}
            for row in self.retry_worklist
            if (accepted := self._taken_leads.get(lead_key(row)))
        ]

    @property
    def lead_journeys(self):
        submitted = group_by_lead(self.process_submissions)
        queued = group_by_lead(self.latest_payloads)
        for lead in {*submitted, *queued}:
            rows, ledger_rows = submitted[lead], [
                self._ledger.get(row["request_id"]) for row in queued[lead]
            ]
            delivered_verdicts = {
                row["verdict"] for row in rows if row["route"] == "delivered"
            }
            states = {
                "delivered": "ok" in delivered_verdicts,
                "recovered": delivered_verdicts
                or any(
                    row and row["last_retry_status"] == "Success" for row in ledger_rows
                ),
                "pending": any(row is None or is_eligible(row) for row in ledger_rows),
                "given_up": ledger_rows,
                "lost": any(row["route"] != "rejected" for row in rows),
                "rejected": True,
            }
            first_ts = min(non_null_values(rows, "received_at"), default=None)
            state = next(name for name, applies in states.items() if applies)
            yield make_lead_row(
                lead,
                submissions=len(rows),
                first_received_at=first_ts,
                queued_requests=len(ledger_rows),
                state=state,
            )

    @property
    def lead_schema_profile(self):
        rows_by_path_type = defaultdict(list)
        for row in self.submissions:
            for path_type in (
                documents.iter_path_types(row["value"]) if row["body_valid"] else []
            ):
                rows_by_path_type[path_type].append(row)
        for (path, json_type), rows in rows_by_path_type.items():
            counts = {
                "occurrences": len(rows),
                "submissions": len(set(non_null_values(rows, "seq"))),
            }
            times = {
                "first_seen": rows[0]["received_at"],
                "last_seen": rows[-1]["received_at"],
            }
            yield {"json_path": path, "json_type": json_type, **counts, **times}

    @property
    def stream_repeated_leads(self):
        for rows in group_by_lead(
            row for row in self.submissions if not row["is_retry"]
        ).values():
            for previous, row in pairwise(rows):
                if row["received_at"] - previous["received_at"] <= DAY:
                    yield {**row, "previous_seq": previous["seq"]}

    # Credentials

    @property
    def bypass_audit(self):
        queued = group_by_lead(self.valid_envelopes)
        retries = [row for row in self.submissions if row["is_retry"]]
        for address, rows in group_by(
            retries, lambda row: row["remote_addr"] or ""
        ).items():
            unmatched_count = sum(
                all(
                    record["record_ts"] > row["received_at"]
                    for record in queued[lead_key(row)]
                )
                for row in rows
            )
            times = {
                "first_at": rows[0]["received_at"],
                "last_at": rows[-1]["received_at"],
            }
            yield {
                "remote_addr": address,
                "bypasses": len(rows),
                "unbacked": unmatched_count,
                **times,
            }

    @property
    def token_misuse(self):
        leases_by_token = group_by(self.token_leases, "token")
        for row in self.auth_verdicts:
            if row["verdict"] in ("no_live_token", "token_mismatch"):
                prior_leases = [
                    lease
                    for lease in leases_by_token[row["auth_token"]]
                    if lease["issued_at"] <= row["received_at"]
                ]
                ip_leases = [
                    lease for lease in prior_leases if lease["ip"] == row["ip"]
                ]
                owner = min(
                    ip_leases or prior_leases,
                    key=lambda lease: (NOW - lease["issued_at"], lease["ip"]),
                    default={},
                )
                cause = (
                    "own_expired"
                    if ip_leases
                    else "foreign" if prior_leases else "unknown"
                )
                yield {
                    **row,
                    "cause": cause,
                    "owner_ip": owner.get("ip"),
                    "token_expires_at": owner.get("expires_at"),
                }

    @property
    def token_sharing_groups(self):
        adjacency = defaultdict(set)
        for row in self.token_misuse:
            if row["cause"] == "foreign" and row["ip"]:
                adjacency[row["ip"]].add(row["owner_ip"])
                adjacency[row["owner_ip"]].add(row["ip"])
        for ip, neighbours in adjacency.items():
            component = {ip}
            while (
                expanded := component.union(*(adjacency[node] for node in component))
            ) != component:
                component = expanded
            yield {
                "ip": ip,
                "group_ip": min(component),
                "group_size": len(component),
                "neighbours": len(neighbours),
            }

    @property
    def replayed_client_ids(self):
        for rows in group_by(
            (row for row in self.auth_verdicts if row["ip"] is not None), "auth_id"
        ).values():
            addresses = non_null_values(rows, "remote_addr")
            if len(set(addresses)) > 1:
                counts = {
                    "submissions": len(rows),
                    "accepted": non_null_values(rows, "verdict").count("ok"),
                }
                times = {
                    "first_at": rows[0]["received_at"],
                    "last_at": rows[-1]["received_at"],
                }
                yield {
                    **rows[0],
                    "addresses": len(set(addresses)),
                    "first_addr": addresses[0],
                    **counts,
                    **times,
                }

    @property
    def stream_rejection_alerts(self):
        slide = timedelta(minutes=5)
        windows = defaultdict(list)
        for row in self._on_route("rejected"):
            latest_start = row["received_at"] - (row["received_at"] - NOW) % slide
            for start in (
                (latest_start, latest_start - slide)
                if row["remote_addr"] is not None
                else ()
            ):
                windows[row["remote_addr"], start].append(row)
        for (address, start), rows in windows.items():
            if len(rows) >= 5:
                counts = {
                    "rejections": len(rows),
                    "claimed_ips": len(set(non_null_values(rows, "ip"))),
                }
                yield {
                    "remote_addr": address,
                    "window_start": start,
                    "window_end": start + 2 * slide,
                    **counts,
                }

    # Downstream API

    @cached_property
    def delivery_outcomes(self):
        return [delivery_outcome(result) for result in self._results.values()]

    @cached_property
    def _calls_by_hour(self):
        return sorted(
            group_by(
                self.delivery_outcomes, lambda row: truncate_to_hour(row["finished_at"])
            ).items()
        )

    @property
    def outage_episodes(self):
        episodes = []
        for hour, calls in self._calls_by_hour:
            faults = sum(
                call["status_code"] is None or call["status_code"] >= 500
                for call in calls
            )
            if 2 * faults >= len(calls):
                if not episodes or episodes[-1]["ended_at"] != hour:
                    episodes.append(
                        {
                            "started_at": hour,
                            "ended_at": hour,
                            "down_hours": 0,
                            "calls": 0,
                            "faults": 0,
                        }
                    )
                for name, increment in {
                    "ended_at": HOUR,
                    "down_hours": 1,
                    "calls": len(calls),
                    "faults": faults,
                }.items():
                    episodes[-1][name] += increment
        return episodes

    @property
    def top_failure_reasons(self):
        failed = [row for row in self.delivery_outcomes if not row["delivered"]]
        for day, rows in group_by(
            failed, lambda row: row["finished_at"].date()
        ).items():
            reasons = group_by(
                rows,
                lambda row: (
                    row["status_code"] or 0,
                    re.sub("[0-9]+", "#", row["response"]),
                ),
            )
            for rank, reason in enumerate(
                sorted(reasons, key=lambda key: (-len(reasons[key]), key))[:5], 1
            ):
                seqs = non_null_values(reasons[reason], "seq")
                counts = {
                    "failures": len(seqs),
                    "failure_share": len(seqs) / len(rows),
                    "example_seq": min(seqs),
                }
                code, pattern = reason
                yield {
                    "finished_date": day,
                    "reason_rank": rank,
                    "status_code": code,
                    "pattern": pattern,
                    **counts,
                }

    @property
    def stream_delivery_health(self):
        for hour, calls in self._calls_by_hour:
            delivered = sum(non_null_values(calls, "delivered"))
            durations = non_null_values(calls, "elapsed_ms")
            yield {
                "hour_start": hour,
                "calls": len(calls),
                "delivered": delivered,
                "timeouts": non_null_values(calls, "error_kind").count("timeout"),
                "failure_rate": (len(calls) - delivered) / len(calls),
                "mean_elapsed_ms": (
                    sum(durations) / len(durations) if durations else None
                ),
                "max_elapsed_ms": max(durations, default=None),
            }

    @property
    def stream_unmatched_deliveries(self):
        arrivals = {row["seq"]: row["received_at"] for row in self._log}
        for seq in {*arrivals, *self._results}:
            start = arrivals.get(seq)
            end = self._results.get(seq, {}).get("finished_at")
            if not start or not end or end - start > timedelta(seconds=10):
                problem = (
                    "no_submission"
                    if not start
                    else "no_result" if not end else "overdue"
                )
                yield {
                    "seq": seq,
                    "problem": problem,
                    "received_at": start,
                    "finished_at": end,
                }

    # Dead-letter queue

    @property
    def queue_archive(self):
        for record in self._records:
            value = record["record_value"]
            size, digest = (
                (None, None)
                if value is None
                else (len(value), hashlib.sha256(value).hexdigest())
            )
            yield {**record, "value_bytes": size, "value_sha256": digest}

    @cached_property
    def _parsed_records(self):
        rows = []
        for record in self.queue_archive:
            value = parse(record["record_value"])
            envelope = value if isinstance(value, dict) else {}
            lead = envelope.get("LeadData")
            request_id = RawJsonNumber(envelope.get("RequestId"))
            violations = {
                "empty": not (record["record_value"] or b"").strip(b" \t\r\n"),
                "malformed": value is INVALID,
                "not_object": not isinstance(value, dict),
                "no_request_id": request_id is None,
                "no_lead": lead is None,
                "lead_not_object": not isinstance(lead, dict),
            }
            reason = next(
                (name for name, applies in violations.items() if applies), None
            )
            rows.append(
                {**record, "request_id": request_id, "lead": lead, "reason": reason}
            )
        return rows

    @cached_property
    def valid_envelopes(self):
        return [
            {**row, **documents.lead_fields(row["lead"])}
            for row in self._parsed_records
            if not row["reason"]
        ]

    @property
    def envelope_quarantine(self):
        return [row for row in self._parsed_records if row["reason"]]

    @property
    def stream_queue_inflow(self):
        for hour, rows in group_by(
            self._parsed_records, lambda row: truncate_to_hour(row["record_ts"])
        ).items():
            totals = {
                "invalid_records": len(non_null_values(rows, "reason")),
                "value_bytes": sum(non_null_values(rows, "value_bytes")),
            }
            yield {"hour_start": hour, "records": len(rows), **totals}

    @cached_property
    def _payloads(self):
        return {
            request_id: {
                **rows[-1],
                "copies": len(rows),
                "first_queued_at": min(non_null_values(rows, "record_ts")),
            }
            for request_id, rows in group_by(self.valid_envelopes, "request_id").items()
        }

    latest_payloads = stream_payload_store = property(
        lambda self: list(self._payloads.values())
    )

    def _retried_lead(self, request_id: str) -> dict:
        payload = self._payloads[request_id]
        id_fields = {
            name: payload[f"lead_{name.lower()}"]
            for name in ("Sequence", "Source", "Name")
        }
        return {
            "Id": id_fields if payload["has_id"] else None,
            "Val": payload["lead_val"],
        }

    @property
    def queued_leads_to_xml(self):
        for request_id in self._payloads:
            yield {
                "request_id": request_id,
                "lead_xml": documents.to_xml("root", self._retried_lead(request_id)),
            }

    @property
    def queue_offset_gaps(self):
        for records in group_by(self._records, "record_partition").values():
            for previous, current in pairwise(records):
                first = previous["record_offset"] + 1
                last = current["record_offset"] - 1
                if first <= last:
                    times = {
                        "before_ts": previous["record_ts"],
                        "after_ts": current["record_ts"],
                    }
                    yield {
                        **previous,
                        "first_missing": first,
                        "last_missing": last,
                        "missing": last - first + 1,
                        **times,
                    }

    @property
    def duplicate_queued_leads(self):
        payload_key = itemgetter("lead_name", "lead_val")
        for rows in group_by_lead(self.latest_payloads).values():
            first = min(rows, key=itemgetter("first_queued_at", "request_id"))
            group = {"request_ids": len(rows), "first_request_id": first["request_id"]}
            yield from (
                {**row, **group, "same_payload": payload_key(row) == payload_key(first)}
                for row in rows
                if rows[1:]
            )

    @property
    def retry_field_loss(self):
        dropped_fields = Counter()
        for row in self.latest_payloads:
            dropped_fields.update(
                ("lead", name) for name in row["lead"].keys() - {"Id", "Val"}
            )
            if row["has_id"]:
                dropped_fields.update(
                    ("Id", name)
                    for name in row["lead"]["Id"].keys()
                    - {"Sequence", "Source", "Name"}
                )
        for (scope, name), total in dropped_fields.items():
            yield {
                "scope": scope,
                "member_name": name,
                "requests": total,
                "request_share": total / len(self._payloads),
            }

    @property
    def dead_letter_reconciliation(self):
        failed = group_by_lead(self._on_route("dead_lettered"))
        queued = group_by_lead(self.latest_payloads)
        oldest_ts = min(non_null_values(self._records, "record_ts"), default=None)
        for lead in {*failed, *queued}:
            expected = len(failed[lead])
            actual = len(queued[lead])
            last_failed_at = max(
                non_null_values(failed[lead], "received_at"), default=None
            )
            if expected != actual:
                finding = (
                    "surplus"
                    if actual > expected
                    else (
                        "expired"
                        if oldest_ts and last_failed_at < oldest_ts
                        else "missing"
                    )
                )
                yield make_lead_row(
                    lead,
                    expected=expected,
                    queued=actual,
                    last_failed_at=last_failed_at,
                    finding=finding,
                )

    # Retries and the ledger

    @staticmethod
    def _new_row(request_id: str) -> dict:
        empty_outcome = {"last_retry_status": "", "last_response": ""}
        return {
            "request_id": request_id,
            "retry_count": 0,
            **empty_outcome,
            "create_ts": NOW,
            "updated_ts": NOW,
        }

    @cached_property
    def ledger_register(self):
        inserts = [
            {**self._new_row(key), "inserted": True}
            for key in self._payloads
            if key not in self._ledger
        ]
        rows = [{**row, "inserted": False} for row in self._ledger.values()] + inserts
        return sorted(rows, key=itemgetter("create_ts", "request_id"))

    def _due(self, ledger) -> list[dict]:
        return [
            row
            for row in ledger
            if is_eligible(row) and row["request_id"] in self._payloads
        ]

    def _answer(self, row: dict) -> dict:
        return self._answers.get(
            (row["request_id"], row["retry_count"] + 1), TIMEOUT_RESPONSE
        )

    def _attempted(self, row: dict, ts: datetime) -> dict:
        attempt = row["retry_count"] + 1
        return {
            **row,
            **retry_outcome(self._answer(row)),
            "attempt": attempt,
            "retry_count": attempt,
            "updated_ts": ts,
        }

    def runs(
        self, max_runs: int | None = None, budget: int | None = None
    ) -> tuple[list[dict], list[dict]]:
        """Simulate daily retry runs and return the final ledger and all attempts."""
        ledger = {row["request_id"]: row for row in self.ledger_register}
        attempts = []
        for run in count() if max_runs is None else range(max_runs):
            if not (eligible_rows := self._due(ledger.values())[:budget]):
                break
            for row in eligible_rows:
                attempts.append(
                    {**self._attempted(row, NOW + run * DAY), "run_no": run + 1}
                )
                ledger[row["request_id"]] = attempts[-1]
        return list(ledger.values()), attempts

    stream_ledger_ingest = property(lambda self: self.ledger_register)
    retry_cycle = property(lambda self: self.runs(1)[0])
    retry_outcomes = property(
        lambda self: [retry_outcome(response) for response in self._answers.values()]
    )

    @cached_property
    def retry_worklist(self):
        return [
            {
                **self._payloads[row["request_id"]],
                **row,
                "send_position": position,
                "attempt": row["retry_count"] + 1,
            }
            for position, row in enumerate(self._due(self.ledger_register), 1)
        ]

    @property
    def orphaned_requests(self):
        return [
            row
            for row in self._ledger.values()
            if is_eligible(row) and row["request_id"] not in self._payloads
        ]

    @property
    def resubmit_leads(self):
        request_options = {
            "query_string": "retryJob=true",
            "content_type": "application/json",
        }
        for row in self.retry_worklist:
            response = self._answer(row)
            body = compact(self._retried_lead(row["request_id"]))
            yield {
                **row,
                **response,
                **request_options,
                "request_body": body,
                "response_body": response["body"],
            }

    @property
    def attempt_log(self):
        for row in self.runs(1)[1]:
            status = "N/A" if row["api_status"] is None else row["api_status"]
            yield {
                **row,
                "api_status": status,
                "response_start": row["last_response"][:100],
            }

    @property
    def run_summary(self):
        yield {
            "records": len(self._records),
            "valid_records": len(self.valid_envelopes),
            "seen": len(self._payloads),
            "inserted": len(self._payloads.keys() - self._ledger.keys()),
            "eligible": sum(map(is_eligible, self.ledger_register)),
            "attempted": len(self.retry_worklist),
            "orphaned": len(self.orphaned_requests),
        }

    @property
    def status_after_run(self):
        for rows in group_by(self.retry_cycle, "last_retry_status").values():
            counts = {
                "attempts": sum(non_null_values(rows, "retry_count")),
                "still_eligible": sum(map(is_eligible, rows)),
            }
            yield {**rows[0], "requests": len(rows), **counts}

    @property
    def retry_until_drained(self):
        ledger, attempts = self.runs()
        attempt_counts = Counter(non_null_values(attempts, "request_id"))
        return [
            {**row, "attempts_made": attempt_counts[row["request_id"]]}
            for row in ledger
        ]

    @property
    def budgeted_backlog_drain(self):
        return self.runs(budget=math.ceil(len(self.retry_worklist) / 3))[1]

    @property
    def ledger_history(self):
        attempts = group_by(self.runs()[1], "request_id")
        for initial in self.ledger_register:
            versions = [initial, *attempts[initial["request_id"]], {"updated_ts": None}]
            for version_no, (row, next_row) in enumerate(pairwise(versions), 1):
                change_kind = (
                    "attempt"
                    if version_no > 1
                    else "registered" if initial["inserted"] else "existing"
                )
                validity = {
                    "valid_from": row["updated_ts"],
                    "valid_to": next_row["updated_ts"],
                }
                yield {
                    **row,
                    "version_no": version_no,
                    "change_kind": change_kind,
                    **validity,
                }

    @property
    def ledger_apply_attempts(self):
        for row in self._ledger.values():
            applied = (
                row["retry_count"] is not None
                and self._answer(row) is not TIMEOUT_RESPONSE
            )
            yield {
                **(self._attempted(row, NOW) if applied else row),
                "applied": applied,
            }

    @property
    def ledger_retention(self):
        for request_id, row in self._ledger.items():
            is_final = (
                row["last_retry_status"] == "Success" or (row["retry_count"] or 0) >= 4
            )
            yield {
                **row,
                "stored_in": (
                    "archive"
                    if is_final and request_id not in self._payloads
                    else "ledger"
                ),
            }

    @property
    def ledger_sql_view(self):
        yield from ({**row, "stage": "before_run"} for row in self._ledger.values())
        for row in self.retry_cycle:
            yield {**row, "stage": "after_run"}
            is_final = (
                row["last_retry_status"] == "Success" or (row["retry_count"] or 0) >= 4
            )
            if not is_final or row["request_id"] in self._payloads:
                yield {**row, "stage": "after_retention"}

    @property
    def ledger_rebuild(self):
        past_responses = {
            (row["request_id"], row["attempt"]): row
            for row in self._responses
            if row["responded_at"] < NOW
        }
        attempts_by_id = group_by(past_responses.values(), "request_id")
        yield from (
            self._new_row(request_id)
            for request_id in self._payloads
            if request_id not in attempts_by_id
        )
        for attempts in attempts_by_id.values():
            latest = retry_outcome(max(attempts, key=itemgetter("attempt")))
            times = {
                "create_ts": min(non_null_values(attempts, "responded_at")),
                "updated_ts": latest["responded_at"],
            }
            yield {**latest, "retry_count": latest["attempt"], **times}

    @property
    def exhausted_requests_export(self):
        for request_id, row in self._ledger.items():
            if (row["retry_count"] or 0) >= 4 and row["last_retry_status"] != "Success":
                payload = self._payloads.get(request_id, documents.lead_fields(None))
                yield {**payload, **row, "has_payload": request_id in self._payloads}

    @property
    def recent_requests(self):
        rows = sorted(
            self._ledger.values(),
            key=lambda row: (NOW - row["create_ts"], row["request_id"]),
        )
        return [{**row, "recency": rank} for rank, row in enumerate(rows[:10], 1)]

    @property
    def backlog_aging(self):
        start_times = defaultdict(list)
        for row in filter(is_eligible, self.ledger_register):
            payload = self._payloads.get(row["request_id"])
            state = (
                "unregistered"
                if row["inserted"]
                else "waiting" if payload else "orphaned"
            )
            times = ([] if row["inserted"] else [row["create_ts"]]) + (
                [payload["first_queued_at"]] if payload else []
            )
            start_times[state, row["retry_count"], (NOW - min(times)) // DAY].append(
                min(times)
            )
        for (state, retry_count, age_days), times in start_times.items():
            counts = {"requests": len(times), "open_since": min(times)}
            yield {
                "state": state,
                "retry_count": retry_count,
                "age_days": age_days,
                **counts,
            }

    @property
    def expiring_requests(self):
        retention = NOW - min(non_null_values(self._records, "record_ts"), default=NOW)
        records = group_by(self.valid_envelopes, "request_id")
        for row in self.retry_worklist:
            expires_at, attempts_left = (
                max(non_null_values(records[row["request_id"]], "record_ts"))
                + retention,
                4 - row["retry_count"],
            )
            runs_left = sum(
                NOW + run * DAY < expires_at for run in range(attempts_left)
            )
            if runs_left < attempts_left:
                yield {
                    **row,
                    "leaves_at": expires_at,
                    "attempts_left": attempts_left,
                    "runs_left": runs_left,
                }

    @property
    def retry_yield_by_attempt(self):
        request_ids = set(non_null_values(self._responses, "request_id"))
        recovered = set()
        for attempt, rows in sorted(group_by(self.retry_outcomes, "attempt").items()):
            statuses = Counter(non_null_values(rows, "last_retry_status"))
            recovered |= {
                row["request_id"]
                for row in rows
                if row["last_retry_status"] == "Success"
            }
            counts = {
                "successes": statuses["Success"],
                "empties": statuses["Empty"],
                "failures": statuses["Failure"],
            }
            rates = {
                "success_rate": statuses["Success"] / len(rows),
                "recovered_share": len(recovered) / len(request_ids),
            }
            yield {
                "attempt": attempt,
                "attempts": len(rows),
                "recovered": len(recovered),
                **counts,
                **rates,
            }

    @property
    def ledger_audit(self):
        responses = group_by(self._responses, "request_id")
        for request_id, row in self._ledger.items():
            retry_count, outcome_columns = row["retry_count"], (
                "last_retry_status",
                "last_response",
            )
            attempts = [
                call["attempt"]
                for call in responses[request_id]
                if call["responded_at"] <= row["updated_ts"]
            ]
            recorded, response = max(attempts, default=0), self._answers.get(
                (request_id, retry_count)
            )
            outcome = response and retry_outcome(response)
            findings = {
                "null_field": None in row.values(),
                "unknown_status": row["last_retry_status"]
                not in (None, "", "Success", "Empty", "Failure"),
                "count_out_of_range": retry_count not in (None, 0, 1, 2, 3, 4),
                "count_mismatch": retry_count not in (None, recorded),
                "outcome_mismatch": outcome
                and any(
                    row[name] not in (None, outcome[name]) for name in outcome_columns
                ),
            }
            yield from (
                {**row, "finding": name, "recorded_attempts": recorded}
                for name in findings
                if findings[name]
            )


get_reference_results = cache(ByHand)
