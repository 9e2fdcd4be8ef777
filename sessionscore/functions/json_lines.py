"""JSON Lines parsing that preserves each value as the producer wrote it.

``from_json`` alone is too lenient for a raw layer: it ignores content after the first object, fails
on very long or deeply nested values, and reformats others (``19.90`` becomes ``19.9``). It is used
only for lines that a regex validates as flat objects. The few others fall back to `strict_json`.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionscore.functions import strict_json
from sessionscore.functions.columns import ColumnOrName, as_column

_SPACE = r"[ \t]*+"
_NAME = r'"[^"\\\x00-\x1F]{0,200}+"'
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?+(?:0|[1-9]\d{0,50}+)(?:\.\d{1,50}+)?+(?:[eE][+-]?+\d{1,5}+)?+"
_MEMBER = (
    f"{_SPACE}{_NAME}{_SPACE}:{_SPACE}(?:{_STRING}|{_NUMBER}|null|true|false){_SPACE}"
)
_FLAT_OBJECT = rf"\A{_SPACE}\{{{_MEMBER}(?:,{_MEMBER})*+\}}{_SPACE}\z"

_MAX_FLAT_LINE_BYTES = 100_000


def is_blank(line: ColumnOrName) -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return ~as_column(line).rlike(r"\S")


def is_flat_object(line: ColumnOrName) -> Column:
    """Check whether a line is one flat JSON object within the size limit, with no escaped keys."""
    return (F.octet_length(line) <= _MAX_FLAT_LINE_BYTES) & as_column(line).rlike(
        _FLAT_OBJECT
    )


def _parse_flat_object(
    line: ColumnOrName, fields: Sequence[str], schema: str
) -> Column:
    """Parse a flat JSON object, quoting numbers first to preserve their formatting."""
    field_pattern = "|".join(re.escape(name) for name in fields)
    quoted = F.regexp_replace(
        line, f'("(?:{field_pattern})"{_SPACE}:{_SPACE})({_NUMBER})', '$1"$2"'
    )
    return F.from_json(quoted, schema)


def parse_object(
    line: ColumnOrName, is_flat: ColumnOrName, fields: Sequence[str]
) -> Column:
    """Parse top-level fields into a struct of strings; null unless the line is exactly one object.

    ``is_flat`` is the line's `is_flat_object` result. The Python UDF receives null for flat lines.
    """
    schema = f"struct<{', '.join(f'`{name}`: string' for name in fields)}>"
    read_fields = strict_json.read_fields

    @F.arrow_udf(schema)
    def parse_strictly(lines: pa.Array) -> pa.Array:
        return read_fields(lines, fields)

    fallback = parse_strictly(F.when(~as_column(is_flat), as_column(line)))
    return F.when(
        as_column(is_flat), _parse_flat_object(line, fields, schema)
    ).otherwise(fallback)
