"""Tests for parsing arbitrary raw lines into typed records. Bad data is synthetic."""

import json
import math
import re
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farelake.functions import parsing
from farelake.operators import quality
from farelake.schemas import TRIP_FIELDS
from tests import rows

# (field name, raw JSON value, expected parsed value)
CONVERSION_CASES = [
    ("fare_inr", "12.5", 12.5),
    ("fare_inr", '" 1e2 "', 100.0),
    ("fare_inr", '"-.5"', -0.5),
    ("fare_inr", '"Infinity"', math.inf),
    ("fare_inr", "NaN", math.nan),
    ("fare_inr", '"unknown"', None),
    ("fare_inr", '"1d"', None),
    ("fare_inr", '"0x10"', None),
    ("fare_inr", '"inf"', None),
    ("fare_inr", "true", None),
    ("fare_inr", "[1]", None),
    ("fare_inr", r'"\"NaN\""', None),
    ("fare_inr", r'"\"Infinity\""', None),
    ("fare_inr", "-Infinity", -math.inf),
    ("fare_inr", "1e999", math.inf),
    ("fare_inr", f"2.5{'0' * 1200}", 2.5),
    ("passenger_count", "4.99999999999999999", 4),
    ("passenger_count", "0.99999999999999999", 0),
    ("passenger_count", f'" -009.{"9" * 50}"', -9),
    ("passenger_count", f"4{'9' * 30}.9e-30", 4),
    ("passenger_count", "3.00000000000000000001", 3),
    ("duration_min", "2147483647.99999999999", 2**31 - 1),
    ("duration_min", "4.9", 4),
    ("duration_min", '"-2.7"', -2),
    ("duration_min", "2147483647.9", 2**31 - 1),
    ("duration_min", "4294967298", None),
    ("duration_min", '"NaN"', None),
    ("event_id", '" kept as is "', " kept as is "),
    ("event_id", '""', ""),
    ("event_id", "17", "17"),
    ("event_id", "12345678901234567890.1", "12345678901234567890.1"),
    ("event_id", "12345678901234567890.2", "12345678901234567890.2"),
    ("event_id", "1e999", "1e999"),
    ("event_id", "0.00010", "0.00010"),
    ("event_id", "NaN", "NaN"),
    ("event_id", r'[1.10, "2, 3]\"", {"4": -0}]', r'[1.10,"2, 3]\"",{"4":-0}]'),
    ("event_id", "false", "false"),
    ("event_id", '{"a": [1]}', '{"a":[1]}'),
    ("event_id", "null", None),
    ("event_timestamp", '"2024-01-01T01:00:00+05:30"', datetime(2023, 12, 31, 19, 30)),
    (
        "event_timestamp",
        '"2024-01-01 01:02:03.000004"',
        datetime(2024, 1, 1, 1, 2, 3, 4),
    ),
    ("event_timestamp", '"2024-01-01T01:02-0100"', datetime(2024, 1, 1, 2, 2)),
    ("event_timestamp", '"2024-01-01"', datetime(2024, 1, 1)),
    ("event_timestamp", '"2024-01-01T07"', datetime(2024, 1, 1, 7)),
    ("event_timestamp", '"2024-01-01-02:30"', datetime(2024, 1, 1, 2, 30)),
    (
        "event_timestamp",
        '"2024-01-01T01:02:03,5+01"',
        datetime(2024, 1, 1, 0, 2, 3, 500000),
    ),
    ("event_timestamp", '"2024-02-30T00:00:00Z"', None),
    ("event_timestamp", '"2024-01-01T25:00:00Z"', None),
    ("event_timestamp", '"01/02/2024 10:00"', None),
    ("event_timestamp", '"2024"', None),
    ("event_timestamp", "1704067200", None),
]

# (raw line, expected event ID)
LINE_PARSING_CASES = [
    ('\ufeff{"event_id": "marked"}', "marked"),
    (' {"event_id": "padded"} \r', "padded"),
    ('{"event_id": "first", "event_id": "last"}', "last"),
    ('{"event_id": "a], [b"}', "a], [b"),
    (f'{{"event_id": "long", "unused": {"7" * 1200}}}', "long"),
    ('{"event_id": "a:1e9, b", "unused": 1}', "a:1e9, b"),
    ('{"event_id": 01}', None),
    ('{"event_id": 1.}', None),
    ('{"event_id": 1, 2: 3}', None),
    ('{"Event_ID": "other key", "trip": {"event_id": "nested"}}', None),
    ('{"event_id": "cut", "fare_inr": 1', None),
    ('{"event_id": "a"} trailing', None),
    ('{"event_id": "a"}]', None),
    ('{"event_id": "a"}, {"event_id": "b"}', None),
    ('[{"event_id": "in an array"}]', None),
    ("{'event_id': 'single quotes'}", None),
    ("null", None),
    ("42", None),
]


def make_json_line(field: str, value: str) -> str:
    return f'{{"{field}": {value}, "pickup_zone": "North"}}'


@pytest.fixture(scope="module")
def parsed(spark):
    lines = [make_json_line(field, value) for field, value, _ in CONVERSION_CASES] + [
        *dict(LINE_PARSING_CASES)
    ]
    records = quality.bronze_records(rows.bronze(spark, {"batch": lines}))
    return {record.raw_line: record for record in records.collect()}


@pytest.mark.parametrize(("field", "value", "expected"), CONVERSION_CASES)
def test_value_is_cast_or_nulled_without_affecting_other_fields(
    parsed, field, value, expected
):
    record = parsed[make_json_line(field, value)]
    assert repr(record[field]) == repr(expected)
    assert record.pickup_zone == "North"


@pytest.mark.parametrize(("line", "event_id"), LINE_PARSING_CASES)
def test_fields_are_parsed_only_from_single_valid_json_object(parsed, line, event_id):
    assert [parsed[line][field] for field in TRIP_FIELDS] == [event_id, *[None] * 11]


def test_typical_line_is_parsed_only_once(spark, monkeypatch):
    monkeypatch.setattr(
        parsing, "_BARE_NUMBER", "(a pattern that fails when it is used"
    )
    lines = rows.bronze(
        spark, {"b": [rows.line("0815-4e"), rows.line(fare_inr="1.5"), "{"]}
    )
    assert len(quality.bronze_records(lines).collect()) == 3


def test_parser_codegen_stays_below_jit_method_size_limit(spark, tmp_path, capsys):
    rows.bronze(spark, {"b": [rows.line()]}).write.parquet(
        path := str(tmp_path / "lines")
    )
    quality.classify_lines(spark.read.parquet(path)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


def test_parser_skips_blank_lines_and_keeps_duplicates(spark):
    lines = rows.bronze(spark, {"b": ["", " \t\r", "\ufeff", rows.line(), rows.line()]})
    assert rows.values(quality.bronze_records(lines), "event_id") == ["e1", "e1"]


def test_source_batch_id_comes_from_path_not_payload(spark):
    lines = rows.bronze(spark, {"by name": [rows.line(batch_id="by payload")]})
    actual = rows.values(quality.bronze_records(lines), "source_batch_id", "batch_id")
    assert actual == [("by name", "by payload")]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.tuples(st.text(), st.floats(), st.booleans()), min_size=40, max_size=40)
)
def test_arbitrary_strings_and_floats_round_trip(spark, samples):
    lines = [
        json.dumps({"event_id": text, "fare_inr": number}, ensure_ascii=ensure_ascii)
        for text, number, ensure_ascii in samples
    ]
    records = quality.bronze_records(
        rows.bronze(spark, {"b": lines}), ["event_id", "fare_inr"]
    )
    actual = [
        (row.event_id, repr(row.fare_inr))
        for row in records.orderBy("line_no").collect()
    ]
    assert actual == [(text, repr(number)) for text, number, _ in samples]
