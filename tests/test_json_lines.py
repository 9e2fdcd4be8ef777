"""Tests for parsing JSON Lines events. The malformed lines are synthetic test data."""

import json
import random

import pytest

from sessionscore.functions.json_lines import is_flat_object
from sessionscore.operators.events import parse_lines
from sessionscore.sources.schemas import EVENT_FIELDS
from tests import made_up
from tests.compare import collect_records, rows


@pytest.fixture
def parse(spark):
    def parse_to_dict(lines):
        df = made_up.table(
            spark, [(line,) for line in lines], "line string"
        ).repartition(1)
        return {row["line"]: row for row in collect_records(parse_lines(df, "line"))}

    return parse_to_dict


def test_non_string_values_are_preserved_verbatim(parse):
    values = [
        *(
            "101",
            "101.0",
            "19.90",
            "1e2",
            "-0",
            "1E+400",
            "12345678901234567890.50",
            "NaN",
            "true",
        ),
        *(
            '{"amount": 1.50, "price": 2.0}',
            "[1,  2.10, [ ]]",
            '{"note": "a } \\" ] b"}',
        ),
    ]
    cases = {
        f'{{"other": {{"price": [7]}}, "price" : {text} , "z": 1}}': text
        for text in values
    }
    assert {line: row["price"] for line, row in parse(cases).items()} == cases


def test_strings_are_unescaped_and_otherwise_untouched(parse):
    cases = {
        '{"price": " 5 "}': " 5 ",
        '{"price": ""}': "",
        '{"price": null}': None,
        '{"price": "caf\\u00e9 \\"x\\" \\\\"}': 'café "x" \\',
        '{"price": "{not an object}"}': "{not an object}",
        '{"price": "\\"price\\": 1.50,"}': '"price": 1.50,',
        '{"price": "' + "9" * 200_000 + '"}': "9" * 200_000,
    }
    assert {line: row["price"] for line, row in parse(cases).items()} == cases


def test_uses_last_top_level_field_with_exact_name(parse):
    cases = {
        '{"Price": 1}': None,
        '{"device": {"price": 1}}': None,
        '{"price": 1, "price": 2.50}': "2.50",
        '{"price": 1, "price": null}': None,
        '{"price": [1], "price": [ 2 ]}': "[ 2 ]",
        '{"price": [1], "price": "[2]"}': "[2]",
    }
    parsed = parse(cases)
    assert {line: row["price"] for line, row in parsed.items()} == cases
    assert not any(row["broken"] for row in parsed.values())


def test_malformed_or_non_object_lines_yield_null_fields(parse):
    valid = '{"event_type": "view", "price": 1}'
    lines = [
        *(
            valid[:-1],
            valid[:16],
            f"{valid} x",
            valid * 2,
            f"{valid},{valid}",
            f"{valid}]",
        ),
        *(f"[{valid}]", "[]", "null", "17", '"text"', "plain text"),
        *(
            "{'price': 1}",
            '{"price": 01}',
            '{"product_id":"6","price":-INF}',
            '{"price":+Infinity}',
        ),
        '{"product_id":"8"},{"event_time":"sessionscore:end-of-line"}',
    ]
    parsed = parse(lines)
    assert sorted(parsed) == sorted(lines)
    for row in parsed.values():
        assert row["broken"] and all(row[name] is None for name in EVENT_FIELDS), row


def test_parses_long_tokens_and_deeply_nested_values(parse):
    def make_nested_array(depth):
        return "[" * depth + "]" * depth

    cases = {
        f'{{"unread": {"7" * 5_000}, "price": 19.90}}': "19.90",
        f'{{"unread": {make_nested_array(50_000)}, "price": 19.90}}': "19.90",
        f'{{"{"name" * 20_000}": 1, "price": 19.90}}': "19.90",
        f'{{"unread": {make_nested_array(17)}, "price":[ 1.50 ]}}': "[ 1.50 ]",
        f'{{"price": {make_nested_array(1_001)}}}': make_nested_array(1_001),
        f'{{"price": {"7" * 5_000}.0}}': "7" * 5_000 + ".0",
        '{"pr\\u0069ce": 19.90}': "19.90",
    }
    assert {line: row["price"] for line, row in parse(cases).items()} == cases


def test_flat_and_nested_parsers_decode_escapes_identically(parse):
    price_field = r'"price": "\ud83d\ude42 \ud83d \u0000\/\b"'
    flat, nested = parse(
        [f"{{{price_field}}}", f'{{{price_field}, "more": []}}']
    ).values()
    assert flat["price"] == nested["price"] == "🙂 ? \x00/\b"


def test_flat_objects_qualify_for_jvm_parser(spark):
    lines = [
        made_up.json_line(made_up.event("10:00:00", "é")),
        '{"a":-1.50e3,"b":null, "c":true}',
    ]
    df = made_up.table(spark, [(line,) for line in lines], "line string")
    assert rows(df.select(is_flat_object("line"))) == [(True,), (True,)]


def test_blank_lines_are_skipped(parse):
    assert list(parse(["", "  ", "\t", " {} "])) == [" {} "]


def generate_corrupted_lines(count: int) -> set[str]:
    """Mutate valid JSON lines by randomly inserting, replacing or deleting a few characters."""
    rng, lines = random.Random(11), set()
    valid_lines = [
        '{"event_type":"view","product_id":1012,"note":"27\\" wide","price":44.50}',
        '{"price": -1.0e2, "more": {"price": 3.10, "list": [1, null]}, "user_session": "a\\u00e9"}',
    ]
    tokens = [
        *"{}[]\",:\\ \t\x00\x0c/#'0.e-+ué",
        "",
        "",
        "null",
        '"price":',
        "//",
        "},{",
    ]
    while len(lines) < count:
        line = rng.choice(valid_lines)
        for _ in range(rng.randint(1, 3)):
            offset = rng.randint(0, len(line))
            line = (
                line[:offset]
                + rng.choice(tokens)
                + line[offset + rng.choice([0, 0, 1, 5]) :]
            )
        lines.add(line)
    return lines


def test_fuzzed_lines_match_strict_json_parser(parse):
    lines = generate_corrupted_lines(20_000)
    parsed = parse(lines)
    for line in lines:
        try:
            fields = json.loads(line, parse_int=str, parse_float=str)
        except ValueError:
            fields = None
        assert parsed[line]["broken"] != isinstance(fields, dict), line
        for name in EVENT_FIELDS:
            value = fields.get(name) if isinstance(fields, dict) else None
            if isinstance(value, list | dict):
                assert parsed[line][name] in line
            else:
                assert parsed[line][name] == value, line
