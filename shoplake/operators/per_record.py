"""Apply a user-supplied Python function to each record.

Records are transferred in Arrow batches and passed as dicts, with ids and decimals at full precision and
nulls as ``None``. Prefer native Column expressions where possible.
"""

import traceback
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from shoplake.schemas import TEXT, columns

RecordFunction = Callable[[dict], Mapping[str, object]]

FAILURE_SCHEMA = columns(error_type=TEXT, error_message=TEXT, traceback=TEXT)

# Exceptions Arrow raises when a value cannot be converted to the target type.
_CONVERSION_ERRORS = (pa.ArrowException, ArithmeticError, TypeError, ValueError)


def map_records(
    df: DataFrame, function: RecordFunction, schema: StructType
) -> DataFrame:
    """Map each record to exactly one row of ``schema``. Any exception fails the job."""
    return df.mapInArrow(
        partial(_map_batches, function, to_arrow_schema(schema)), schema
    )


def try_map_records(
    df: DataFrame, function: RecordFunction, schema: StructType
) -> DataFrame:
    """Add the function's ``result`` to each record, or a ``failure`` on an exception or ``schema`` mismatch."""
    outcome_schema = columns(result=schema, failure=FAILURE_SCHEMA)
    batch_mapper = partial(_try_map_batches, function, to_arrow_type(outcome_schema))
    mapped_df = df.mapInArrow(batch_mapper, columns(df.schema, _outcome=outcome_schema))
    return mapped_df.select("*", "_outcome.*").drop("_outcome")


def _map_batches(
    function: RecordFunction, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [function(record) for record in _records(batch)], schema
        )


def _try_map_batches(
    function: RecordFunction, outcome: pa.DataType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        outcomes = [_try_map_record(function, record) for record in _records(batch)]
        try:
            outcome_array = pa.array(outcomes, outcome)
        except _CONVERSION_ERRORS:
            outcome_array = pa.concat_arrays(
                [
                    _outcome_to_arrow(record_outcome, outcome)
                    for record_outcome in outcomes
                ]
            )
        yield batch.append_column("_outcome", outcome_array)


def _try_map_record(function: RecordFunction, record: dict) -> dict:
    try:
        return {"result": function(record)}
    except Exception as error:
        return _build_failure(error)


def _outcome_to_arrow(record_outcome: dict, outcome: pa.DataType) -> pa.Array:
    try:
        return pa.array([record_outcome], outcome)
    except _CONVERSION_ERRORS as error:
        return pa.array([_build_failure(error)], outcome)


def _build_failure(error: Exception) -> dict:
    details = type(error).__name__, str(error), traceback.format_exc()
    return {
        "failure": {
            name: text.encode(errors="replace").decode()
            for name, text in zip(FAILURE_SCHEMA.names, details)
        }
    }


def _records(batch: pa.RecordBatch) -> Iterator[dict]:
    names = batch.schema.names
    return (
        dict(zip(names, values))
        for values in zip(*map(_to_python_values, batch.columns))
    )


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a Python list.

    Converting via pandas is several times faster, but turns null floats into NaN and lists into arrays,
    so floating-point and nested types bypass it.
    """
    if pa.types.is_floating(column.type) or pa.types.is_nested(column.type):
        return column.to_pylist()
    values = column.to_pandas(integer_object_nulls=True, timestamp_as_object=True)
    return values.to_numpy(dtype=object, na_value=None).tolist()
