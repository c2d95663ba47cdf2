"""Tests for text, timestamp and JSON column expressions. All emails, phone numbers and malformed JSON are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import concat, lit, parse_json, size

from tests.building import at, create_df
from tests.comparing import collect_sorted_rows
from tillhouse.functions import jsontext
from tillhouse.functions.text import clean_email, clean_loyalty_id, clean_phone, tidy
from tillhouse.functions.times import (
    date_key,
    parse_iso_timestamp,
    parse_plain_timestamp,
    utc_date,
    utc_month,
)

NORMALIZATION_CASES = {
    tidy: {
        " a \t b\r\n": "a b",
        "a b": "a b",
        " \n": None,
        "": None,
        " a": " a",
        "a\fb": "a\fb",
        None: None,
    },
    clean_loyalty_id: {" mb 1\t": "MB 1", " ": None},
    clean_email: {
        " Ana@Mail.Example\n": "ana@mail.example",
        "a@b": "a@b",
        "a@@b": None,
        "a@b@c": None,
        "a\tb@c": None,
        "@b": None,
        "a@": None,
        "-": None,
    },
    clean_phone: {
        "0812-3456-789": "+628123456789",
        "+62 (812) 3456789": "+628123456789",
        "00812345678": "+620812345678",
        "081234567": "+6281234567",
        "08123456": None,
        "1234567890123456": None,
        "٠٨١٢٣٤٥٦٧٨٩": None,
        "-": None,
    },
}


def evaluate_column_function(spark, function, inputs, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(
        collect_sorted_rows(df.select("value", function("value").alias("result")))
    )


@pytest.mark.parametrize("function", NORMALIZATION_CASES)
def test_normalization_is_correct_and_idempotent(spark, function):
    expected = NORMALIZATION_CASES[function]
    assert evaluate_column_function(spark, function, expected) == expected
    assert (
        evaluate_column_function(spark, lambda text: function(function(text)), expected)
        == expected
    )


def test_dates_and_months_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        at("2024-12-31 23:59:59.999999"),
        at("2025-01-01"),
        at("1969-12-31 23:59:59.5"),
    ]
    dates = [date(2024, 12, 31), date(2025, 1, 1), date(1969, 12, 31)]
    assert evaluate_column_function(spark, utc_date, timestamps, "timestamp") == dict(
        zip(timestamps, dates)
    )
    assert evaluate_column_function(spark, utc_month, timestamps, "timestamp") == {
        ts: ts.date().replace(day=1) for ts in timestamps
    }
    assert evaluate_column_function(spark, date_key, dates[:1], "date") == {
        dates[0]: 20241231
    }


def test_parse_iso_timestamp(spark):
    expected = {
        "2025-01-05T10:00:00": at("2025-01-05 10:00"),
        "2025-01-05T10:00": at("2025-01-05 10:00"),
        "2025-01-05T10:00:00.000001Z": at("2025-01-05 10:00:00.000001"),
        "2025-01-05T10:00:00,5+07:00": at("2025-01-05 03:00:00.5"),
        "2025-01-05T10:00:00-0130": at("2025-01-05 11:30"),
        "2025-02-30T10:00:00": None,
        "2025-01-05": None,
        "2025": None,
        "now": None,
    }
    assert evaluate_column_function(spark, parse_iso_timestamp, expected) == expected


def test_parse_plain_timestamp_accepts_only_one_format(spark):
    expected = {
        "2025-01-05T10:00:00": at("2025-01-05 10:00"),
        "2025-01-05T10:00:00Z": None,
        "2025-1-5T10:00:00": None,
    }
    assert evaluate_column_function(spark, parse_plain_timestamp, expected) == expected


def test_parse_object_accepts_only_a_single_well_formed_object(spark):
    valid = ["{}", ' {"a": 1}\n', '{"a": 1, "a": 2}', '{"other": [1, {"b": null}]}']
    invalid = ["", "null", "1", "[{}]", "{} {}", "{},{}", "{} x"]
    invalid += ["{'a': 1}", '{"a": 1,}', '{"a": NaN}', '{"b": 01}', '{"a"']
    actual = evaluate_column_function(
        spark,
        lambda text: jsontext.parse_object(text, "a variant").isNotNull(),
        valid + invalid,
    )
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_parse_objects_accepts_only_arrays_of_objects(spark):
    expected = {
        "[]": 0,
        '[{}, {"a": 1}]': 2,
        "{}": None,
        "[{}, 1]": None,
        "[null]": None,
        "[{}": None,
        "[] []": None,
    }
    assert (
        evaluate_column_function(
            spark,
            lambda text: size(jsontext.parse_objects(text, "a variant")),
            expected,
        )
        == expected
    )


def test_json_fields_are_read_without_type_coercion(spark):
    def parse_field(text):
        return jsontext.parse_object(concat(lit('{"a":'), text, lit("}")), "a variant")[
            "a"
        ]

    values = ['"7"', "7", "7.0", "7e0", "2147483648", "true", "null", '["x"]']
    strings = evaluate_column_function(
        spark, lambda text: jsontext.as_string(parse_field(text)), values
    )
    integers = evaluate_column_function(
        spark, lambda text: jsontext.as_integer(parse_field(text), "int"), values
    )
    assert strings == dict.fromkeys(values) | {'"7"': "7"}
    assert integers == dict.fromkeys(values) | {"7": 7}


def test_row_to_json_preserves_nulls_and_microseconds(spark):
    df = create_df(
        spark, "name string, seen timestamp", [(None, at("2025-01-05 23:00:00.000001"))]
    )
    [(text,)] = collect_sorted_rows(df.select(jsontext.row_to_json("name", "seen")))
    assert json.loads(text) == {"name": None, "seen": "2025-01-05T23:00:00.000001Z"}


def test_json_injection_cannot_escape_parser_envelope(spark):
    suffixes = [
        '],"x":[1',
        '],"values":[{"id":"b"}',
        '],"closed":true}',
        ",{}]}",
        ",null",
        ",[{}]]}",
    ]
    object_cases = {'{"id":"a"}' + suffix: False for suffix in suffixes} | {
        '{"id":"a"}': True
    }
    assert (
        evaluate_column_function(
            spark,
            lambda text: jsontext.parse_object(text, "id variant").isNotNull(),
            object_cases,
        )
        == object_cases
    )
    array_cases = {'[{"id":"a"}]' + suffix: False for suffix in suffixes} | {
        '[{"id":"a"}]': True
    }
    assert (
        evaluate_column_function(
            spark,
            lambda text: jsontext.parse_objects(text, "id variant").isNotNull(),
            array_cases,
        )
        == array_cases
    )


def test_as_text_formats_numbers_without_scientific_notation(spark):
    expected = {
        "1.2e10": "12000000000",
        "-5E-7": "-0.0000005",
        "1e40": "1" + "0" * 40,
        "1e2": "100",
        '"1E5"': "1E5",
    }
    assert (
        evaluate_column_function(
            spark, lambda text: jsontext.as_text(parse_json(text)), expected
        )
        == expected
    )
