import pytest
from pyspark.sql import functions as F

from shoplake.functions import json_values
from shoplake.functions.json_values import (
    array_length,
    get_json_type,
    parse_json,
    parse_record,
    parse_records,
    read_record,
    read_records,
    read_value,
)
from shoplake.schemas import DATE, DOUBLE, FLAG, INT, LONG, MONEY, TEXT, TIME, columns
from tests.rows import evaluate

# JSON literals and their expected parsed values, keyed by target data type.
CASES = {
    LONG: {
        "7": 7,
        '"7"': 7,
        "7.0": 7,
        "4e9": 4_000_000_000,
        "9223372036854775807": 2**63 - 1,
        "7.5": None,
        "9223372036854775808": None,
        '" 7"': None,
        '"7\\n"': None,
        "true": None,
        '""': None,
    },
    INT: {'"3"': 3, "2.5": 3, "-2.5": -3, "2147483648": None},
    MONEY: {
        "1.005": "1.01",
        '"-1.005"': "-1.01",
        "1234567890123456.78": "1234567890123456.78",
        "1e2": "100.00",
        "1e16": None,
        '"1,250.00"': None,
        '"n/a"': None,
        '{"amount": 1}': None,
        "null": None,
    },
    DOUBLE: {
        "1.47": 1.47,
        '"2"': 2.0,
        '"NaN"': None,
        "1e999": None,
        '"1e999"': None,
        '"1d"': None,
    },
    FLAG: {"true": True, "false": False, '"true"': None, "1": None},
    DATE: {
        '"2024-02-29"': "2024-02-29",
        '"2024-02-30"': None,
        '"2024-02-01T00:00:00"': None,
        "2024": None,
    },
    TIME: {
        '"2024-01-01"': "2024-01-01 00:00:00",
        '"2024-03-10 02:30:00"': "2024-03-10 02:30:00",
        '"2024-01-01T01:02:03.5+03:00"': "2023-12-31 22:02:03.500000",
        '"2024-11-03T06:30:00Z"': "2024-11-03 06:30:00",
        '"2024-01-01T01:02"': None,
        '"31/12/2024"': None,
        '"2024-01-01T25:00:00"': None,
        "1700000000": None,
    },
    TEXT: {
        '"\\u00e9 "': "é ",
        '""': "",
        "24366": "24366",
        "true": "true",
        '{"a": [1]}': '{"a":[1]}',
        "null": None,
    },
}

# Synthetic test inputs that are intentionally invalid JSON.
MALFORMED = [
    '{"a": 1',
    '{"a": 1} x',
    '{"a": 1}}',
    '{"a": 1},{"a": 2}',
    "{'a': 1}",
    '{"a": 1, "b": NaN}',
    "",
    None,
]


@pytest.mark.parametrize(
    "data_type", CASES, ids=lambda data_type: data_type.simpleString()
)
def test_values_are_parsed_strictly(spark, data_type):
    json_strings = [f'{{"a": {value}}}' for value in CASES[data_type]]
    actual = evaluate(
        spark,
        "text string",
        json_strings,
        read_value(parse_json("text"), "$.a", data_type),
    )
    assert dict(zip(CASES[data_type], actual)) == CASES[data_type]


def test_malformed_json_yields_null_fields(spark):
    assert set(
        evaluate(
            spark, "text string", MALFORMED, read_value(parse_json("text"), "$.a", LONG)
        )
    ) == {None}


def test_array_length_is_zero_for_non_arrays(spark):
    json_strings = ["[{}, null, 3]", "[]", "null", "{}", '"[1]"', "[1", "[1]]", None]
    assert evaluate(
        spark, "text string", json_strings, array_length(parse_json("text"))
    ) == [3, 0, 0, 0, 0, 0, 0, 0]


def test_get_json_type_returns_type_names(spark):
    json_types = evaluate(
        spark,
        "text string",
        ["[1]", "false", "1.5", "{}", '"1"', "null"],
        get_json_type(parse_json("text")),
    )
    assert json_types == ["array", "boolean", "number", "object", "string", None]


def test_default_applies_only_to_missing_keys(spark):
    (currency,) = read_record(
        parse_json("text"), columns(currency=TEXT), defaults={"currency": "SAR"}
    )
    json_strings = [
        "{}",
        '{"currency": null}',
        '{"currency": "USD"}',
        '{"Currency": "USD"}',
    ]
    assert evaluate(spark, "text string", json_strings, currency) == [
        "SAR",
        None,
        "USD",
        "SAR",
    ]


def test_unparseable_array_elements_keep_their_position(spark):
    ids = F.transform(
        read_records(parse_json("text"), columns(id=LONG)), lambda record: record["id"]
    )
    assert evaluate(
        spark, "text string", ['[{"id": "1"}, null, 5, {}]', "{}"], ids
    ) == [[1, None, None, None], None]


def test_direct_record_parsing_matches_variant_parsing(spark):
    schema = columns(a=LONG, b=INT, c=MONEY, d=TEXT, e=TIME)
    # Synthetic edge cases, including intentionally invalid JSON.
    edge_cases = [
        "-0",
        "-0.0",
        "01",
        "1.",
        "1.50",
        "9" * 9,
        "9" * 16 + ".99",
        "9" * 18,
        r'"\ud83d"',
        r'"\x"',
        '"\t"',
        '"🛒"',
    ]
    literals = [*edge_cases, *(value for cases in CASES.values() for value in cases)]
    objects = [
        f'{{"{key}": {value}}}' for key in "abcdez" for value in literals
    ] + MALFORMED[:-1]
    objects += [
        '{"a":1,"a":2}',
        '{"a":1,"a":null}',
        r'{"a":"1"}',
        '{"A":1}',
        '{"a":1,}',
        "{ }",
        "null",
        "3",
    ]
    json_strings = [
        None,
        *objects,
        *(f' [{text} ,\n{{"b": 1}}]' for text in objects),
        "[]",
        "[{},]",
        "[{}{}]",
        "[{}] x",
    ]
    record = F.struct(*read_record(parse_json("text"), schema))
    for direct_expr, variant_expr in (
        (parse_record("text", schema), record),
        (parse_records("text", schema), read_records(parse_json("text"), schema)),
    ):
        assert evaluate(spark, "text string", json_strings, direct_expr) == evaluate(
            spark, "text string", json_strings, variant_expr
        )


def test_large_array_of_simple_records_parses_without_variant_fallback(
    spark, monkeypatch
):
    monkeypatch.setattr(
        json_values, "parse_json", lambda _: F.lit(None).cast("variant")
    )
    text = "[" + ", ".join(['{"total": 1.5, "sku": "x", "id": 7}'] * 50_000) + "]"
    (records,) = evaluate(
        spark,
        "text string",
        [text],
        parse_records("text", columns(id=LONG, total=MONEY)),
    )
    assert records == [(7, 1.5)] * 50_000
