"""Data contract validation for tables and JSON payloads."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shoplake.functions.json_values import (
    key_path,
    get_json_type,
    get_variant,
    get_variant_map,
    parse_json,
    read_value,
)
from shoplake.operators.stacking import union_with_label
from shoplake.session import create_literal_df

OK, WARNING, ERROR = "ok", "warning", "error"

TYPE_FAMILIES = {
    "int": (IntegralType,),
    "float": (FractionalType,),
    "string": (StringType,),
    "bool": (BooleanType,),
    "datetime": (TimestampType, TimestampNTZType, DateType),
    "dict": (StructType, MapType),
    "list": (ArrayType,),
}

FINDINGS_SCHEMA = StructType(
    [StructField(name, ArrayType(StringType())) for name in ("errors", "warnings")]
)

# The JSON type used to serialize each type family.
_JSON_KINDS = {
    "int": "number",
    "float": "number",
    "string": "string",
    "bool": "boolean",
    "datetime": "string",
    "dict": "object",
    "list": "array",
}


@dataclass(frozen=True)
class Contract:
    """A data contract defining each field's type family, the non-nullable fields and the required fields.

    If ``required`` is None, all of ``fields`` are required. A required field need not have a declared type.
    """

    fields: Mapping[str, str]
    not_null: Sequence[str] = ()
    required: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if unknown := set(self.fields.values()) - set(TYPE_FAMILIES):
            raise ValueError(f"unknown type families: {', '.join(sorted(unknown))}")
        if unknown := {name for name in self.not_null if not self.requires(name)}:
            raise ValueError(
                f"not among the required fields: {', '.join(sorted(unknown))}"
            )

    @property
    def names(self) -> list[str]:
        """The names of all typed or required fields."""
        return list(dict.fromkeys([*self.fields, *(self.required or ())]))

    def requires(self, name: str) -> bool:
        """Return whether the field is required."""
        return name in (self.fields if self.required is None else self.required)

    def with_optional(self, **fields: str) -> "Contract":
        """Return a copy of this contract with additional optional typed fields."""
        return Contract(
            {**self.fields, **fields},
            self.not_null,
            list(filter(self.requires, self.names)),
        )


# Record contracts for each source. The nested variants describe the shop's raw API payloads.
CONTRACTS = {
    "orders": Contract(
        {
            "id": "int",
            "customer_id": "int",
            "status": "string",
            "total_amount": "float",
            "created_at": "datetime",
        },
        not_null=("id", "customer_id", "total_amount"),
    ),
    "nested_orders": Contract(
        {
            "id": "int",
            "customer": "dict",
            "status": "string",
            "total": "dict",
            "created_at": "datetime",
        },
        not_null=("id", "status", "total"),
    ),
    "customers": Contract(
        {
            "id": "int",
            "email": "string",
            "first_name": "string",
            "last_name": "string",
            "created_at": "datetime",
        },
        not_null=("id", "email"),
    ),
    "products": Contract(
        {
            "id": "int",
            "name": "string",
            "sku": "string",
            "price": "float",
            "created_at": "datetime",
        },
        not_null=("id", "name", "price"),
    ),
    "nested_products": Contract(
        {
            "id": "int",
            "name": "string",
            "sku": "string",
            "price": "dict",
            "created_at": "datetime",
        },
        not_null=("id", "name"),
    ),
    "erp_orders": Contract(
        {
            "order_id": "int",
            "order_name": "string",
            "date_order": "datetime",
            "customer_id": "int",
            "order_amount_total": "float",
            "order_state": "string",
        },
        not_null=("order_id", "order_name", "order_amount_total"),
    ),
    "erp_lines": Contract(
        {
            "order_line_id": "int",
            "order_id": "int",
            "product_name": "string",
            "price_unit": "float",
            "qty": "float",
        },
        not_null=("order_line_id", "order_id", "qty"),
    ),
}

# Contracts for records in the shop's API pages, where some fields are optional.
PAGE_CONTRACTS = {
    "orders": CONTRACTS["orders"].with_optional(discount_amount="float"),
    "customers": CONTRACTS["customers"].with_optional(birthday="datetime"),
    "products": CONTRACTS["products"].with_optional(quantity="int", cost_price="float"),
}


def check_contracts(df: DataFrame, contracts: Mapping[str, Contract]) -> DataFrame:
    """Validate ``df`` in a single scan and return one finding per contract and field.

    A missing required column or a null in a non-nullable column is an error. A type family mismatch is a
    warning. An empty table is inconclusive, so all its findings are warnings.
    """
    column_types = {field.name: field.dataType for field in df.schema}

    def build_finding(contract_name: str, contract: Contract, field: str) -> Column:
        if field in column_types:
            type_matches = field not in contract.fields or isinstance(
                column_types[field], TYPE_FAMILIES[contract.fields[field]]
            )
            null_count = F.count_if(F.col(f"`{field}`").isNull())
            verdict = F.when(
                (null_count > 0) & (field in contract.not_null), ERROR
            ).otherwise(OK if type_matches else WARNING)
        else:
            type_matches = None
            null_count = F.lit(None).cast("long")
            verdict = F.lit(ERROR if contract.requires(field) else OK)
        return F.struct(
            F.lit(contract_name).alias("contract_name"),
            F.lit(field).alias("field_name"),
            F.lit(field in column_types).alias("is_present"),
            F.lit(type_matches).cast("boolean").alias("type_matches"),
            null_count.alias("null_count"),
            F.when(F.count("*") == 0, WARNING).otherwise(verdict).alias("verdict"),
        )

    findings = [
        build_finding(name, contract, field)
        for name, contract in contracts.items()
        for field in contract.names
    ]
    return df.agg(F.array(*findings).alias("findings")).select(F.inline("findings"))


def validate_record(record_col: str, contract: Contract) -> list[Column]:
    """Return the ``errors`` and ``warnings`` columns for a parsed JSON record.

    A missing required key or a null in a non-nullable field is an error. A type mismatch is a warning, and
    quoted numbers count as strings. A record that is not a JSON object is treated as having no keys.
    """
    errors, warnings = [], []
    for name in contract.names:
        value = get_variant(record_col, key_path(name))
        if contract.requires(name):
            violates_not_null = F.is_variant_null(value) & (name in contract.not_null)
            errors.append(
                F.when(value.isNull(), f"{name} is missing").when(
                    violates_not_null, f"{name} is null"
                )
            )
        if family := contract.fields.get(name):
            type_mismatch = (
                value.isNotNull()
                & ~F.is_variant_null(value)
                & ~_matches_type_family(value, family)
            )
            warnings.append(F.when(type_mismatch, f"{name} is not of type {family}"))
    findings = zip(FINDINGS_SCHEMA, (errors, warnings))
    return [
        F.array_compact(F.array(*messages)).cast(field.dataType).alias(field.name)
        for field, messages in findings
    ]


def summarize_contract_results(findings_df: DataFrame) -> DataFrame:
    """Return a ``passed`` flag per contract. Errors fail a contract; warnings do not."""
    return findings_df.groupBy("contract_name").agg(
        F.every(F.col("verdict") != ERROR).alias("passed")
    )


def check_required_keys(
    records_df: DataFrame, required_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the page records missing each required key, and the responses affected, per endpoint.

    A key with a null value counts as present. Records are pre-aggregated per response before the shuffle.
    """

    def build_key_checks(endpoint: str) -> Column:
        checks = [
            F.struct(
                F.lit(key).alias("required_key"),
                get_variant("record", key_path(key)).isNull().alias("is_missing"),
            )
            for key in required_keys[endpoint]
        ]
        return F.when(F.col("endpoint") == endpoint, F.array(*checks))

    checks_df = records_df.select(
        "endpoint",
        "response_no",
        F.inline(F.coalesce(*map(build_key_checks, required_keys))),
    )
    response_counts_df = checks_df.groupBy(
        "endpoint", "required_key", "response_no"
    ).agg(F.count("*").alias("records"), F.count_if("is_missing").alias("missing"))
    zero_counts_df = create_literal_df(
        records_df.sparkSession,
        [
            (endpoint, key, 0, 0)
            for endpoint, keys in required_keys.items()
            for key in keys
        ],
        "endpoint string, required_key string, records bigint, missing bigint",
    )
    return (
        response_counts_df.drop("response_no")
        .unionByName(zero_counts_df)
        .groupBy("endpoint", "required_key")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("missing").alias("missing_count"),
            F.count_if(F.col("missing") > 0).alias("responses_affected"),
        )
    )


def detect_schema_drift(
    old_df: DataFrame, new_df: DataFrame, payload_col: str
) -> DataFrame:
    """Compare two batches of JSON objects and return each top-level key's JSON types and drift status."""
    batches_df = union_with_label(
        {"old": old_df.select(payload_col), "new": new_df.select(payload_col)}, "batch"
    )
    fields_df = batches_df.select(
        "batch",
        F.explode(get_variant_map(parse_json(payload_col))).alias(
            "field_name", "value"
        ),
    )
    types_df = fields_df.select(
        "batch", "field_name", get_json_type("value").alias("kind")
    ).distinct()

    def collect_types(batch: str) -> Column:
        in_batch = F.col("batch") == batch
        return F.when(
            F.some(in_batch),
            F.array_join(
                F.sort_array(F.collect_set(F.when(in_batch, F.col("kind")))), ","
            ),
        )

    comparison_df = types_df.groupBy("field_name").agg(
        collect_types("old").alias("old_types"), collect_types("new").alias("new_types")
    )
    old_types = F.col("old_types")
    new_types = F.col("new_types")
    drift = (
        F.when(old_types.isNull(), "added")
        .when(new_types.isNull(), "removed")
        .when(
            (old_types != "") & (new_types != "") & (old_types != new_types), "retyped"
        )
        .otherwise("same")
    )
    return comparison_df.withColumn("drift", drift)


def _matches_type_family(value: Column, family: str) -> Column:
    type_matches = get_json_type(value) == _JSON_KINDS[family]
    if family == "int":
        as_decimal, as_double = (
            F.try_variant_get(value, "$", sql_type)
            for sql_type in ("decimal(38,18)", "double")
        )
        return type_matches & F.coalesce(as_decimal % 1 == 0, as_double % 1 == 0)
    return (
        type_matches & read_value(value, "$", TimestampNTZType()).isNotNull()
        if family == "datetime"
        else type_matches
    )
