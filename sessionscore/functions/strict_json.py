"""Strict fallback parser for JSON lines, with no limit on nesting depth or value length.

This module imports nothing from the package and is pickled by value for each executor task.
"""

import json
import re
import sys
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Standard JSON tokens, plus the NaN, Infinity and -Infinity literals that common writers emit.
_TOKEN = re.compile(
    r"""[ \t\r\n]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<scalar>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?
                   |true|false|null|NaN|-?Infinity)
      | (?P<mark>.|\Z))""",
    re.VERBOSE | re.DOTALL,
)

_VALUE_START_TOKENS = {"string", "scalar", "{", "["}
_CLOSING_BRACKETS = {"{": "}", "[": "]"}


def members(line: str) -> dict[str, str] | None:
    """Map top-level keys to raw value text. Return None unless the line is exactly one object."""
    raw_values = {}
    bracket_stack = []
    expected = {"{"}
    for token in _TOKEN.finditer(line):
        kind = token.lastgroup if token["mark"] is None else token["mark"]
        if kind == "string" and "name" in expected:
            kind = "name"
        if kind not in expected:
            return None
        if len(bracket_stack) == 1 and kind == "name":
            key = json.loads(token["string"])
        elif len(bracket_stack) == 1 and kind in _VALUE_START_TOKENS:
            start = token.start(token.lastgroup)

        if kind == "name":
            expected = {":"}
        elif kind == ":":
            expected = _VALUE_START_TOKENS
        elif kind == ",":
            expected = {"name"} if bracket_stack[-1] == "}" else _VALUE_START_TOKENS
        elif kind in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[kind])
            expected = {"name", "}"} if kind == "{" else {*_VALUE_START_TOKENS, "]"}
        else:
            if kind in _CLOSING_BRACKETS.values():
                bracket_stack.pop()
            if len(bracket_stack) == 1:
                raw_values[key] = line[start : token.end()]
            expected = {",", bracket_stack[-1]} if bracket_stack else {""}
    return raw_values


def _as_text(raw_value: str) -> str | None:
    if raw_value.startswith('"'):
        # Replace unpaired surrogates with a question mark to match the JVM.
        return json.loads(raw_value).encode(errors="replace").decode()
    return None if raw_value == "null" else raw_value


def read_fields(lines: pa.Array, fields: Sequence[str]) -> pa.Array:
    """Parse each line into a struct of ``fields``, unescaping strings and keeping others as is."""
    records = [
        (
            None
            if parsed is None
            else {name: _as_text(parsed.get(name, "null")) for name in fields}
        )
        for parsed in map(members, lines.drop_null().to_pylist())
    ]
    indices = pc.cumulative_sum(
        pc.if_else(lines.is_valid(), 1, None), start=-1, skip_nulls=True
    )
    return pa.array(records, pa.struct(dict.fromkeys(fields, pa.string()))).take(
        indices
    )
