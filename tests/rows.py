"""Helpers for building small DataFrames and collecting results. All test names, addresses and amounts are synthetic data."""

import json
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.types import (
    DateType,
    DecimalType,
    StringType,
    StructType,
    TimestampNTZType,
)

from shoplake.schemas import INPUT_TABLES
from shoplake.session import create_literal_df

NOW = datetime(2025, 1, 1, 2)
TOMORROW = datetime(2025, 1, 2, 2)


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts.

    Missing dict keys become null. Dates, timestamps and decimals may be passed as strings.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    assert all(set(row) <= set(struct.names) for row in records)
    return create_literal_df(
        spark,
        [
            [_coerce_value(row.get(f.name), f.dataType) for f in struct]
            for row in records
        ],
        struct,
    )


def create_delivery_df(spark, entity, *records, first_no=1):
    """Create an input DataFrame for an entity, with sequential `arrival_no` values unless a record overrides them."""
    metadata = {"loaded_at": "2024-06-01 02:00", "source_system": "SHOP"}
    rows = [
        {"arrival_no": arrival_no, **metadata, **record}
        for arrival_no, record in enumerate(records, start=first_no)
    ]
    return create_df(spark, INPUT_TABLES[f"shop_{entity}"], rows)


def pages(spark, *responses):
    """Create a DataFrame of API responses, each defaulting to a successful first page of the shop's orders."""
    defaults = {
        "scan_id": 1,
        "source_system": "SHOP",
        "endpoint": "orders",
        "page": 1,
        "per_page": 2,
        "http_status": 200,
        "fetched_at": "2025-01-02 03:00",
    }
    rows = [
        {"response_no": response_no, **defaults, **response}
        for response_no, response in enumerate(responses, start=1)
    ]
    return create_df(spark, INPUT_TABLES["api_pages"], rows)


def values(df, *columns):
    """Collect rows as sorted tuples (nulls first), converting dates, timestamps and decimals to strings.

    Return scalars instead of tuples when exactly one column is requested.
    """
    rows = [
        tuple(map(_normalize_value, row))
        for row in (df.select(*columns) if columns else df).collect()
    ]
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def evaluate(spark, schema, inputs, expression):
    """Evaluate a column expression for each input and return the results in input order."""
    df = create_df(
        spark,
        schema,
        [value if isinstance(value, tuple) else (value,) for value in inputs],
    )
    return [_normalize_value(value) for (value,) in df.select(expression).collect()]


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop(*_, **__):
    """Raise `Stopped`. Patch a function with this to simulate a job crash at that call."""
    raise Stopped


def _coerce_value(value, data_type):
    if value is None:
        return None
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(data_type, StringType) and not isinstance(value, str):
        return json.dumps(value)
    if isinstance(value, str) and isinstance(data_type, (TimestampNTZType, DateType)):
        return (date if isinstance(data_type, DateType) else datetime).fromisoformat(
            value
        )
    return value


def _normalize_value(value):
    return str(value) if isinstance(value, (date, Decimal)) else value
