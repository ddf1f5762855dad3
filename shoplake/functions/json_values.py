"""Extract typed values from JSON strings.

Each string is parsed once into a ``variant``, which preserves decimal precision and distinguishes a missing
key from an explicit null. Values are then extracted by path, using the same rules for every source:

* malformed JSON yields no fields;
* numbers may be quoted, IDs must be integral, and extra decimal places round half away from zero;
* timestamps consist of a date with an optional time and offset, and are normalized to UTC;
* any other value is invalid and becomes null, unless the target type is string, in which case its JSON
  representation is returned.
"""

import re
import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shoplake.functions.dates import to_utc_ntz
from shoplake.session import configure_session

# JSON serialization options that preserve null fields and microsecond precision.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
}

_NUMBER_PATTERN = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d{1,4})?"
_INTEGER_PATTERN = r"-?(0|[1-9]\d*)"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"
_END_SENTINEL = secrets.token_hex(8)

# Possessive quantifiers avoid backtracking and keep stack depth from growing with input length.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'


def parse_json(text: Column | str) -> Column:
    """Parse a JSON string into a variant, returning null for invalid JSON.

    Spark stops parsing after the first value and would accept ``{} junk``. To reject trailing content, the
    input is wrapped in an array with a random sentinel and accepted only if the sentinel is the second element.
    """
    if spark := SparkSession.getActiveSession():
        configure_session(spark)

    def unwrap_if_valid(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(pair, "$[1]", "string") == _END_SENTINEL,
            get_variant(pair, "$[0]"),
        )

    # Transform a single-element array so the JSON is parsed once even though the result is referenced twice.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )
    return F.transform(F.array(wrapped), unwrap_if_valid)[0]


def with_parsed_json(
    rows: DataFrame, text: str, name: str, path: str = "$"
) -> DataFrame:
    """Parse a JSON column once per row and add the variant at ``path`` as column ``name``.

    The optimizer inlines a projected expression into every filter that references it, but does not inline
    generator output. Exploding a single-element array therefore prevents repeated parsing.
    """
    configure_session(rows.sparkSession)
    value = parse_json(text) if path == "$" else get_variant(parse_json(text), path)
    return rows.withColumn(name, F.explode(F.array(value)))


def key_path(key: str) -> str:
    """Return the JSON path for a top-level key."""
    return f"$['{key}']"


def get_variant(value: Column | str, path: str) -> Column:
    """Return the variant at ``path``: SQL null if missing, or a variant null for JSON ``null``."""
    return F.try_variant_get(value, path, "variant")


def get_variant_map(value: Column | str, path: str = "$") -> Column:
    """Return the value at ``path`` as a map of variants, or null if it is not an object."""
    return F.try_variant_get(value, path, "map<string,variant>")


def get_variant_array(value: Column | str, path: str = "$") -> Column:
    """Return the value at ``path`` as an array of variants, or null if it is not an array."""
    return F.try_variant_get(value, path, "array<variant>")


def get_raw_json_elements(text: Column | str, path: str) -> Column:
    """Return the elements of the array at ``path`` as raw JSON strings.

    Variants sort keys and serialize 47.0 as 47, so JSON intended for storage is extracted from the source string.
    """
    if not re.fullmatch(r"\$\.\w+", path):
        return F.from_json(F.get_json_object(text, path), "array<string>")
    # Fast path: an array under a top-level key can be extracted in one parsing pass instead of two.
    key = path.removeprefix("$.")
    return F.from_json(text, f"`{key}` array<string>")[key]


def array_length(value: Column | str, path: str = "$") -> Column:
    """Return the length of the array at ``path``, or 0 if the value is not an array."""
    return F.coalesce(
        F.array_size(F.try_variant_get(value, path, "array<struct<>>")), F.lit(0)
    )


def is_object(value: Column | str, path: str = "$") -> Column:
    """Return whether the value at ``path`` is an object."""
    return F.try_variant_get(value, path, "struct<>").isNotNull()


def is_non_empty_object(value: Column | str, path: str = "$") -> Column:
    """Return whether the value at ``path`` is an object with at least one key."""
    return F.coalesce(F.size(get_variant_map(value, path)) > 0, F.lit(False))


def get_json_type(value: Column | str) -> Column:
    """Return the JSON type (array, boolean, number, object or string), or null for a JSON null or missing value."""
    type_name = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    is_json_type_name = type_name.isin("array", "boolean", "object", "string")
    return F.when(is_json_type_name, type_name).when(type_name != "void", "number")


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast a string to a number, date or timestamp, returning null unless it exactly matches the expected format."""

    def matches(pattern: str) -> Column:
        return F.rlike(text, F.lit(rf"\A{pattern}\z"))

    if isinstance(data_type, StringType):
        return text
    converted = text.try_cast(data_type.simpleString())
    if isinstance(data_type, LongType):
        number = text.try_cast("decimal(38,18)")
        is_integral = matches(_NUMBER_PATTERN) & (number == F.floor(number))
        return F.when(matches(_INTEGER_PATTERN), converted).when(
            is_integral, number.try_cast("bigint")
        )
    if isinstance(data_type, IntegerType):
        return F.when(
            matches(_NUMBER_PATTERN), text.try_cast("decimal(10,0)").try_cast("int")
        )
    if isinstance(data_type, DecimalType):
        return F.when(matches(_NUMBER_PATTERN), converted)
    if isinstance(data_type, DoubleType):
        return F.when(
            matches(_NUMBER_PATTERN) & (F.abs(converted) < float("inf")), converted
        )
    if isinstance(data_type, DateType):
        return F.when(matches(_DATE_PATTERN), converted)
    if isinstance(data_type, TimestampNTZType):
        naive_ts = F.when(matches(f"{_DATE_PATTERN}({_TIME_PATTERN})?"), converted)
        return naive_ts.when(
            matches(_DATE_PATTERN + _TIME_PATTERN + _UTC_OFFSET_PATTERN),
            to_utc_ntz(text.try_cast("timestamp")),
        )
    raise TypeError(f"cannot read text as {data_type.simpleString()}")


def read_value(value: Column | str, path: str, data_type: DataType) -> Column:
    """Extract the value at ``path`` as ``data_type``, returning null if it is missing, null or invalid."""
    if isinstance(data_type, BooleanType):
        literal = F.to_json(get_variant(value, path))
        return F.when(literal == "true", True).when(literal == "false", False)
    return strict_cast(F.try_variant_get(value, path, "string"), data_type)


def read_record(
    value: Column | str,
    schema: StructType,
    paths: Mapping[str, str] | None = None,
    defaults: Mapping[str, object] | None = None,
) -> list[Column]:
    """Extract one column per field of ``schema``, using the field name as the key unless ``paths`` overrides it.

    Defaults apply only to missing keys; explicit nulls are preserved.
    """
    record = F.col(value) if isinstance(value, str) else value
    paths, defaults = paths or {}, defaults or {}

    def read_field(field: StructField) -> Column:
        path = paths.get(field.name, key_path(field.name))
        field_value = read_value(record, path, field.dataType)
        if field.name in defaults:
            field_value = F.when(
                get_variant(record, path).isNull(), defaults[field.name]
            ).otherwise(field_value)
        return field_value.alias(field.name)

    return [read_field(field) for field in schema]


def read_records(value: Column | str, schema: StructType) -> Column:
    """Convert a variant array to an array of structs with string, numeric or datetime fields; null for non-arrays."""
    texts = F.try_variant_get(
        value, "$", ArrayType(_to_string_schema(schema)).simpleString()
    )
    return F.transform(texts, lambda record: _cast_fields(record, schema))


def parse_record(text: Column | str, schema: StructType) -> Column:
    """Parse a JSON string into a struct of string, numeric or datetime fields. Non-objects yield all-null fields.

    If every value already matches its target type, a ``from_json`` fast path avoids the much costlier variant.
    """
    texts = F.try_variant_get(
        parse_json(text), "$", _to_string_schema(schema).simpleString()
    )
    variant_fallback = F.transform(
        F.array(texts), lambda record: _cast_fields(record, schema)
    )[0]
    return _from_json_if_matches(text, _build_object_pattern(schema), schema).otherwise(
        variant_fallback
    )


def parse_records(text: Column | str, schema: StructType) -> Column:
    """Apply ``read_records`` to a JSON string, using the same fast path as ``parse_record``."""
    fast_path_pattern = _build_list_pattern(r"\[", _build_object_pattern(schema), r"\]")
    return _from_json_if_matches(text, fast_path_pattern, ArrayType(schema)).otherwise(
        read_records(parse_json(text), schema)
    )


def record_json(*columns: Column | str) -> Column:
    """Serialize the columns to a JSON object that round-trips losslessly."""
    return F.to_json(F.struct(*columns), LOSSLESS_JSON_OPTIONS)


def _to_string_schema(schema: StructType) -> StructType:
    return StructType([StructField(name, StringType()) for name in schema.names])


def _cast_fields(texts: Column, schema: StructType) -> Column:
    return F.struct(
        *(
            strict_cast(texts[field.name], field.dataType).alias(field.name)
            for field in schema
        )
    )


def _from_json_if_matches(
    text: Column | str, pattern: str, data_type: DataType
) -> Column:
    return F.when(
        F.rlike(
            text, F.lit(rf"\A{_WHITESPACE_PATTERN}{pattern}{_WHITESPACE_PATTERN}\z")
        ),
        F.from_json(text, data_type),
    )


def _build_object_pattern(schema: StructType) -> str:
    """Build a regex matching flat objects for which ``from_json`` gives the same result as this module's rules."""
    field_patterns = {
        f'"{re.escape(field.name)}"': _build_value_pattern(field.dataType)
        for field in schema
    }
    unknown_key_pattern = rf'(?!{"|".join(field_patterns)})"\w++"'
    field_patterns[unknown_key_pattern] = (
        f"{_STRING_PATTERN}|true|false|{_build_value_pattern(DecimalType(36, 18))}"
    )
    pair_pattern = "|".join(
        f"{key}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{value}|null)"
        for key, value in field_patterns.items()
    )
    return _build_list_pattern(r"\{", f"(?:{pair_pattern})", r"\}")


def _build_list_pattern(opening: str, entry: str, closing: str) -> str:
    return f"{opening}{_WHITESPACE_PATTERN}(?:{entry}{_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}(?!{closing})|(?={closing})))*+{closing}"


def _build_value_pattern(data_type: DataType) -> str:
    """Build a regex matching values that fit ``data_type`` without unquoting, rounding or overflow."""

    def build_integer_pattern(max_digits: int) -> str:
        return rf"-?(?:0|[1-9]\d{{0,{max_digits - 1}}}+)"

    if isinstance(data_type, DecimalType) and 0 < data_type.scale < data_type.precision:
        return rf"{build_integer_pattern(data_type.precision - data_type.scale)}(?:\.\d{{1,{data_type.scale}}}+)?+"
    return {
        StringType(): _STRING_PATTERN,
        LongType(): build_integer_pattern(18),
        IntegerType(): build_integer_pattern(9),
    }.get(data_type, "null")
