"""Configuration-driven column mappings."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from shoplake.functions.text import trim_upper
from shoplake.operators.dedup import last_per_key
from shoplake.operators.stacking import union_with_label
from shoplake.schemas import DATE, LONG, MONEY, TEXT, columns
from shoplake.session import setting

UNIFIED_ORDER_SCHEMA = columns(
    order_id=LONG,
    order_reference=TEXT,
    order_date=DATE,
    order_status=TEXT,
    customer_name=TEXT,
    total_amount=MONEY,
    currency=TEXT,
)

# For each source system, maps the unified columns it provides to SQL expressions over its silver orders.
ORDER_MAPPINGS = {
    "SHOP": {
        "order_id": "order_id",
        "order_reference": "reference_id",
        "order_date": "order_date",
        "order_status": "order_status",
        "customer_name": "customer_name",
        "total_amount": "total_amount",
        "currency": "currency",
    },
    "ERP": {
        "order_id": "order_id",
        "order_reference": "order_name",
        "order_date": "order_date",
        "order_status": "order_state",
        "customer_name": "customer_name",
        "total_amount": "amount_total",
    },
}


class MappingResult(NamedTuple):
    """The projected rows and an error message for each invalid mapping, keyed by mapping id."""

    rows: DataFrame
    unusable: dict[int, str]


def apply_field_mappings(
    records: DataFrame,
    mappings: DataFrame,
    source_system: str,
    target_schema: StructType,
    keep: Sequence[str] = (),
) -> MappingResult:
    """Project ``records`` onto ``target_schema`` using the mapping table.

    Each column uses the source system's active mapping with the highest id. Values that fail to cast become
    null, as do columns without a valid mapping. Rules are SQL and run with the job's privileges, so the
    mapping table must be as trusted as code.
    """
    is_applicable = (
        (F.col("source_system") == source_system)
        & F.col("is_active")
        & F.col("target_field").isin(target_schema.names)
    )
    latest_mappings = last_per_key(
        mappings.filter(is_applicable), "target_field", ["mapping_id"]
    ).collect()
    expressions = {
        field.name: F.lit(None).cast(field.dataType) for field in target_schema
    }
    errors = {}
    # Expressions keep the ANSI mode they were analyzed in, so casts inside a rule return null instead of failing.
    with setting(records.sparkSession, "spark.sql.ansi.enabled", "false"):
        for mapping in latest_mappings:
            try:
                expressions[mapping.target_field] = _build_mapped_column(
                    mapping, records, target_schema[mapping.target_field].dataType
                )
            except (AnalysisException, LookupError) as error:
                errors[mapping.mapping_id] = str(error).strip().splitlines()[0]
        return MappingResult(
            records.select(*keep, *_alias_columns(expressions)), errors
        )


def unify_orders(
    sources: Mapping[str, DataFrame],
    mappings: Mapping[str, Mapping[str, str]] = ORDER_MAPPINGS,
) -> DataFrame:
    """Union orders from several systems into a common schema, tagged with ``source_system``."""

    def conform_orders(system: str) -> DataFrame:
        rules = mappings[system]
        expressions = {
            field.name: F.expr(rules.get(field.name, "NULL")).cast(field.dataType)
            for field in UNIFIED_ORDER_SCHEMA
        }
        return sources[system].select(*_alias_columns(expressions))

    unified = union_with_label(
        {system: conform_orders(system) for system in sources}, "source_system"
    )
    return unified.withColumn("order_status", trim_upper("order_status"))


def _build_mapped_column(
    mapping: Row, records: DataFrame, data_type: DataType
) -> Column:
    if mapping.transformation_rule is not None:
        expression = F.expr(mapping.transformation_rule)
    elif mapping.source_field in records.columns:
        expression = F.col(f"`{mapping.source_field}`")
    else:
        raise LookupError(f"the source has no column {mapping.source_field!r}")
    cast_expression = expression.try_cast(data_type)
    # Validate the expression in a filter, where the analyzer rejects aggregates, windows and generators.
    records.filter(cast_expression.isNull())
    return cast_expression


def _alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    return [expression.alias(name) for name, expression in expressions.items()]
