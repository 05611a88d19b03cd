"""Normalize valid responses that exceed the limits of Spark's JSON parser, so that no valid vectors are lost.

Spark rejects a whole document if it has a duplicate key, a number of over 1,000 digits, or over 1,000 nesting levels.
No state vector field can be an object or a deeply nested array, so those can be emptied without affecting the result.
"""

from __future__ import annotations

import json
import re
from typing import Any

_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]|[^"\[\]{}]+', re.DOTALL)
# One level each for the response object, the states array, a state vector and its sensors array.
_MAX_DEPTH = 4
_MAX_NUMBER_LENGTH = 400


class _RawNumber(str):
    """A JSON number kept as text to avoid floating-point precision loss."""


def normalize_response(body: str) -> str | None:
    """Return ``time`` and ``states`` as JSON that Spark can parse, or ``None`` if ``body`` is not a JSON object."""
    try:
        response = _parsed(_prune_deep_nesting(body))
    except (ValueError, IndexError):
        return None
    if not isinstance(response, dict):
        return None
    return f'{{"time":{_written(response.get("time"))},"states":{_written(response.get("states"))}}}'


def _parse_number(digits: str) -> _RawNumber:
    return _RawNumber(
        digits
        if len(digits) <= _MAX_NUMBER_LENGTH
        else repr(float(digits)).replace("inf", "1e999")
    )


def _parsed(text: str) -> Any:
    # NaN and Infinity are not valid JSON; ``parse_constant=int`` raises on both.
    return json.loads(
        text, parse_int=_parse_number, parse_float=_parse_number, parse_constant=int
    )


def _prune_deep_nesting(text: str) -> str:
    """Validate deeply nested arrays and objects and replace them with ``{}``, innermost first and without recursion."""
    stack: list[list[str]] = [[]]
    for token in _TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}"):
            fragment = "".join(stack.pop())
            if len(stack) > _MAX_DEPTH:
                _parsed(fragment)
                fragment = "{}"
            stack[-1].append(fragment)
    (root_tokens,) = stack
    return "".join(root_tokens)


def _written(value: Any) -> str:
    if isinstance(value, list):
        return f"[{','.join(map(_written, value))}]"
    if isinstance(value, dict):
        return "{}"
    return value if isinstance(value, _RawNumber) else json.dumps(value)
