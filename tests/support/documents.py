"""Pure-Python reference implementations of the per-value transformations."""

import base64
import binascii
import hashlib
import json
import re
import uuid
from datetime import UTC, datetime, timedelta
from urllib.parse import unquote_plus
from xml.sax.saxutils import escape

from leadflow.operators.envelopes import REQUEST_ID_NAMESPACE
from tests.support import aes

INVALID = object()


class Number(str):
    """A JSON number that preserves its original text."""


def parse(text):
    """Parse ``text`` as strict JSON, returning ``INVALID`` on failure."""
    try:
        text = text.decode() if isinstance(text, bytes) else text
        return json.loads(
            text, parse_int=Number, parse_float=Number, parse_constant=int
        )
    except (ValueError, TypeError):
        return INVALID


def compact(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{compact(name)}:{compact(member)}" for name, member in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    if isinstance(value, Number):
        return str(value)
    return re.sub(
        "[\x85\u2028\u2029]",
        lambda match: f"\\u{ord(match[0]):04x}",
        json.dumps(value, ensure_ascii=False),
    )


def RawJsonNumber(value) -> str | None:
    return (
        None
        if value is None
        else str(value) if isinstance(value, str) else compact(value)
    )


def lead_fields(lead) -> dict:
    lead = lead if isinstance(lead, dict) else {}
    has_id = isinstance(lead.get("Id"), dict)
    id_fields = lead["Id"] if has_id else {}
    fields = {
        f"lead_{name.lower()}": RawJsonNumber(id_fields.get(name))
        for name in ("Sequence", "Source", "Name")
    }
    return {**fields, "has_id": has_id, "lead_val": RawJsonNumber(lead.get("Val"))}


def iter_path_types(value, path="$"):
    """Yield ``(path, type)`` for every node in a JSON value, including duplicates."""
    json_types = {
        dict: "object",
        list: "array",
        Number: "number",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    yield path, json_types[type(value)]
    if isinstance(value, dict):
        for name, member in value.items():
            yield from iter_path_types(member, f"{path}.{name}")
    if isinstance(value, list):
        for item in value:
            yield from iter_path_types(item, f"{path}[]")


def to_xml(name: str, value) -> str:
    members = (
        value
        if isinstance(value, dict)
        else {name if isinstance(value, list) else "#text": value}
    )
    attributes, children = [], []
    for key, member in members.items():
        is_scalar = not isinstance(member, dict | list)
        if is_scalar and key.startswith("@"):
            attributes.append(
                ' {}="{}"'.format(
                    _encode_xml_name(key[1:]),
                    escape(RawJsonNumber(member) or "", {'"': "&quot;"}),
                )
            )
        elif is_scalar and key == "#text":
            children += [] if member is None else [escape(RawJsonNumber(member))]
        else:
            children += [
                to_xml(key, item)
                for item in (member if isinstance(member, list) else [member])
            ]
    start_tag = _encode_xml_name(name) + "".join(attributes)
    return (
        f"<{start_tag}>{''.join(children)}</{_encode_xml_name(name)}>"
        if children
        else f"<{start_tag} />"
    )


def _encode_xml_name(name: str) -> str:
    def is_allowed(position: int, character: str) -> bool:
        return (
            character.isalpha()
            or character == "_"
            or (position > 0 and character in "-.0123456789")
        )

    return "".join(
        char if is_allowed(index, char) else f"_x{ord(char):04X}_"
        for index, char in enumerate(name)
    )


def trim(text: str) -> str:
    return re.sub(r"\A[^\S\x1c-\x1f]+|[^\S\x1c-\x1f]+\Z", "", text)


def equals_ignore_case(text: str | None, expected: str) -> bool:
    return text is not None and text.encode().lower() == expected.encode().lower()


def first_header(headers, name: str) -> str | None:
    return next(
        (
            header["value"]
            for header in headers or []
            if header and equals_ignore_case(header["name"], name)
        ),
        None,
    )


def has_flag(query_string: str | None, name: str = "retryJob") -> bool:
    pairs = [
        param.split("=", 1) for param in (query_string or "").split("&") if "=" in param
    ]
    values = [
        unquote_plus(value)
        for key, value in pairs
        if equals_ignore_case(unquote_plus(key), name)
    ]
    return len(values) == 1 and equals_ignore_case(values[0], "true")


def make_token(ip: str, timestamp: str) -> str:
    return base64.b64encode(
        hashlib.sha256(f"{ip}-{timestamp}".encode()).digest()
    ).decode()


def request_id(submission: dict) -> str:
    micros = (submission["received_at"] - datetime.fromtimestamp(0, UTC)) // timedelta(
        microseconds=1
    )
    return str(uuid.uuid5(REQUEST_ID_NAMESPACE, f"{submission['seq']}@{micros}"))


def token_request(body: str | None) -> tuple[int, str | None, str | None]:
    """Validate a token request body and return the HTTP status, IP and timestamp."""
    if not isinstance(parse(body), dict):
        return 400, None, None
    members = json.loads(
        body, parse_int=Number, parse_float=Number, object_pairs_hook=tuple
    )
    ip, timestamp = (
        next(
            (
                value
                for key, value in reversed(members)
                if equals_ignore_case(key, name)
            ),
            None,
        )
        for name in ("ip", "timestamp")
    )
    if isinstance(ip, tuple | list) or isinstance(timestamp, tuple | list):
        return 400, None, None
    ip = trim(RawJsonNumber(ip) or "")
    timestamp = RawJsonNumber(timestamp)
    return (200, ip, timestamp) if ip and timestamp else (417, None, None)


def encrypt_header(plaintext: bytes, key: bytes, iv: bytes) -> str:
    return f"{base64.b64encode(iv).decode()}:{base64.b64encode(aes.encrypt(key, iv, plaintext)).decode()}"


def decrypt_header(header: str | None, key: bytes) -> bytes | None:
    try:
        iv, ciphertext = (
            binascii.a2b_base64(field, strict_mode=True)
            for field in (header or "").split(":")
        )
    except ValueError:
        return None
    return (
        aes.decrypt(key, iv, ciphertext)
        if len(iv) == 16 and ciphertext and len(ciphertext) % 16 == 0
        else None
    )
