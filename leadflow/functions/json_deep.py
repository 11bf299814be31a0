"""Non-recursive strict JSON parser and serializer for the few documents that exceed other parsers' limits.

The JVM parser limits nesting depth and key length, and Python's limits nesting depth. This module has neither limit.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import Any

_TOKEN_PATTERN = re.compile(
    r'[ \t\r\n]*+("(?:[^"\\]++|\\.)*+"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|true|false|null|.)',
    re.DOTALL,
)
_CLOSING_BRACKETS = {dict: "}", list: "]"}


class Number(str):
    """A JSON number stored as its original source text."""


def parse(text: str) -> Any:
    """Parse exactly one strict JSON value or raise ``ValueError``. Duplicate keys take their last position and value."""
    tokens = iter(_TOKEN_PATTERN.findall(text.rstrip(" \t\r\n")))
    root: list = []
    stack: list[dict | list] = [root]
    token = next(tokens, "")
    while True:
        if type(container := stack[-1]) is dict:
            key = _parse_key(token, tokens)
            container.pop(key, None)
            container[key] = value = _parse_value(next(tokens, ""))
        else:
            container.append(value := _parse_value(token))

        token = next(tokens, "")
        if type(value) in _CLOSING_BRACKETS:
            stack.append(value)
            if token != _CLOSING_BRACKETS[type(value)]:
                continue
        while len(stack) > 1 and token == _CLOSING_BRACKETS[type(stack[-1])]:
            stack.pop()
            token = next(tokens, "")
        if token != ("," if len(stack) > 1 else ""):
            raise ValueError(f"unexpected {token[:20]!r}")
        if len(stack) == 1:
            return root[0]
        token = next(tokens, "")


def to_compact_json(value: Any) -> str:
    """Serialize a value returned by ``parse`` to JSON with no whitespace between tokens."""
    parts, stack = [], [("", value)]
    while stack:
        literal, *item = stack.pop()
        parts.append(literal)
        if not item:
            continue
        if type(value := item[0]) in _CLOSING_BRACKETS:
            is_object = type(value) is dict
            members = (
                [(f"{_serialize_scalar(k)}:", v) for k, v in value.items()]
                if is_object
                else [("", v) for v in value]
            )
            parts.append("{" if is_object else "[")
            stack.append((_CLOSING_BRACKETS[type(value)],))
            stack += reversed(
                [
                    ("," * bool(index) + prefix, member)
                    for index, (prefix, member) in enumerate(members)
                ]
            )
        else:
            parts.append(_serialize_scalar(value))
    return "".join(parts)


def _serialize_scalar(value: str | bool | None) -> str:
    return value if type(value) is Number else json.dumps(value, ensure_ascii=False)


def _parse_key(token: str, tokens: Iterator[str]) -> str:
    if not token.startswith('"') or next(tokens, "") != ":":
        raise ValueError(f"expected a member, not {token[:20]!r}")
    return json.loads(token)


def _parse_value(token: str) -> Any:
    """Parse a scalar token, or return an empty container for an opening bracket."""
    if token in ("{", "["):
        return {} if token == "{" else []
    return (
        Number(token) if token.isascii() and token[-1:].isdigit() else json.loads(token)
    )
