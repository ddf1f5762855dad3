"""Helpers for comparing Spark results against DuckDB."""

import json
import math
from decimal import Decimal

import duckdb

from shoplake.schemas import INPUT_TABLES
from shoplake.sources.inputs import input_path


def collect_sql_rows(sql, data_dir):
    """Run a DuckDB query over the input tables and return the rows as dicts."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{input_path(data_dir, name)}')"
            )
        result = conn.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def collect_spark_rows(df):
    """Collect the rows of a DataFrame as dicts."""
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected, ignoring=(), as_json=()):
    """Assert that rows are equal in any order, comparing doubles with a tolerance and ignoring JSON formatting."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _normalize_and_sort_rows(actual, ignoring, as_json),
        _normalize_and_sort_rows(expected, ignoring, as_json),
    ):
        assert actual_row.keys() == expected_row.keys()
        assert {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        } == {}, expected_row


def _normalize_and_sort_rows(rows, ignoring, as_json):
    normalized_rows = [
        {
            name: _normalize_json(row[name]) if name in as_json else row[name]
            for name in row
            if name not in ignoring
        }
        for row in rows
    ]
    return sorted(
        normalized_rows, key=lambda row: [_sort_key(row[name]) for name in sorted(row)]
    )


def _sort_key(value):
    return (
        ""
        if isinstance(value, float)
        else repr(value.normalize() if isinstance(value, Decimal) else value)
    )


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected


def _normalize_json(text):
    try:
        return json.dumps(json.loads(text, parse_int=float), sort_keys=True)
    except (TypeError, ValueError):
        return text
