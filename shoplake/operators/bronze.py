"""Convert source payloads to bronze rows: typed and tagged with ingestion metadata, but not cleaned."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.functions.dates import timestamp_ntz_literal
from shoplake.functions.json_values import (
    get_raw_json_elements,
    get_variant_array,
    is_non_empty_object,
    is_object,
    get_variant,
    parse_json,
    read_record,
    read_value,
    record_json,
    with_parsed_json,
)
from shoplake.sources.feeds import Feed, explode_pages, filter_successful_responses

ERP = "ERP"

# The order in which records reached the warehouse. Paginated records use the response number as arrival_no
# and their position within the page; individually delivered records have position 0 or no position column.
ARRIVAL_SCHEMA = schemas.columns(
    loaded_at=schemas.TIME, arrival_no=schemas.LONG, position=schemas.INT
)


def get_arrival_order_columns(records: DataFrame) -> list[str]:
    """Return the columns that sort these records by arrival and identify a single delivery."""
    return [name for name in ARRIVAL_SCHEMA.names if name in records.columns]


def records_from_pages(pages: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's pages into typed records, plus one row for each malformed page.

    The feed's key is exposed as ``id`` and the full record as ``record_text``. A row with a null ``id`` cannot be
    ingested; ``problem`` then holds the rejection reason and ``received`` the raw text.
    """
    typed_records = (
        explode_pages(pages, feed.records_path)
        .select(
            F.col("response_no").alias("arrival_no"),
            F.col("fetched_at").alias("loaded_at"),
            "source_system",
            "position",
            *feed.fields("record"),
            "record_text",
        )
        .withColumn("id", F.col(feed.key))
    )
    rejection_reason = F.when(F.col("position").isNull(), "malformed page").otherwise(
        "no readable id"
    )
    return typed_records.withColumns(
        {
            **feed.nested_fields("record_text"),
            "problem": F.when(F.col("id").isNull(), rejection_reason),
            "received": F.when(
                F.col("id").isNull(), F.coalesce("record_text", F.lit("null"))
            ),
        }
    )


def to_deliveries(
    df: DataFrame, feed: Feed, arrival_no: Column, loaded_at: datetime
) -> DataFrame:
    """Convert file or database records with arbitrary column types to a feed's delivery schema.

    The same parsing rules apply as for pages: nested columns become JSON text, unparseable values become null,
    and missing columns take the feed's default.
    """
    json_records = df.select(
        arrival_no.alias("arrival_no"), record_json("*").alias("_text")
    )
    return with_parsed_json(json_records, "_text", "_record").select(
        "arrival_no",
        timestamp_ntz_literal(loaded_at).alias("loaded_at"),
        F.lit(feed.source_system).alias("source_system"),
        *feed.fields("_record"),
    )


def records_from_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add ``position`` 0 to the loader's already typed records, to align them with ``records_from_pages``."""
    return deliveries.withColumn("position", F.lit(0))


def get_rejected_records(records: DataFrame, entity: str) -> DataFrame:
    """Return the rows with a null ``id``, formatted as failures for the dead-letter queue.

    Records that arrived already typed have no ``received`` text, so their payload columns are serialized to JSON.
    """
    rejects = records.filter(F.col("id").isNull())
    if "received" not in records.columns:
        payload_columns = [
            name
            for name in records.columns
            if name not in (*schemas.DELIVERY.names, "position")
        ]
        rejects = rejects.withColumns(
            {
                "problem": F.lit("no readable id"),
                "received": record_json(*payload_columns),
            }
        )
    return rejects.select(
        F.concat_ws("/", F.lit("landing"), *get_arrival_order_columns(records)).alias(
            "origin"
        ),
        "source_system",
        F.lit(entity).alias("entity_type"),
        F.lit("ValidationError").alias("error_type"),
        F.concat(F.lit("validation failed: "), "problem").alias("error_message"),
        F.col("received").alias("record"),
    )


def to_raw_records(df: DataFrame, key: str, key_path: str = "$.id") -> DataFrame:
    """Add the business key (null if unparseable) for schemaless ingestion, leaving ``raw_data`` unchanged."""
    parsed = with_parsed_json(df, "raw_data", "_record")
    return parsed.select(
        read_value("_record", key_path, schemas.LONG).alias(key), *df.columns
    )


def parse_erp_headers(responses: DataFrame) -> DataFrame:
    """Return one typed row, with its raw JSON, per successful ERP response that contains an order header."""
    headers = with_parsed_json(
        filter_successful_responses(responses), "body", "_header", "$.order"
    ).filter(is_non_empty_object("_header"))
    typed_headers = headers.select(
        "response_no",
        *read_record("_header", schemas.ERP_HEADER),
        *_erp_audit_columns(F.get_json_object("body", "$.order")),
    )
    return typed_headers.withColumn(
        "shop_order_ship_to", F.get_json_object("raw_data", "$.shop_order_ship_to")
    )


def erp_lines(responses: DataFrame) -> DataFrame:
    """Return one row per order line in the successful ERP responses, including responses without a header."""
    exploded_lines = F.posexplode(
        get_variant_array(parse_json("body"), "$.order_lines")
    ).alias("_index", "_line")
    lines = (
        filter_successful_responses(responses)
        .withColumn("_texts", get_raw_json_elements("body", "$.order_lines"))
        .select("*", exploded_lines)
    )
    return lines.select(
        "response_no",
        (F.col("_index") + 1).alias("line_position"),
        *read_record("_line", schemas.ERP_LINE),
        *_erp_audit_columns(
            F.when(is_object("_line"), F.get("_texts", "_index")).otherwise(
                F.to_json("_line")
            )
        ),
    )


def parse_nested_erp_orders(responses: DataFrame) -> DataFrame:
    """Return one row per fetched ERP order, with the header columns followed by an ``order_lines`` array."""
    parsed = with_parsed_json(
        filter_successful_responses(responses), "body", "_body"
    ).filter(is_non_empty_object("_body", "$.order"))
    lines = F.transform(
        get_variant_array("_body", "$.order_lines"),
        lambda line: F.struct(*read_record(line, schemas.ERP_LINE)),
    )
    header_columns = read_record(get_variant("_body", "$.order"), schemas.ERP_HEADER)
    return parsed.select(
        "response_no",
        *header_columns,
        F.coalesce(lines, F.array()).alias("order_lines"),
    )


def _erp_audit_columns(raw_data: Column) -> list[Column]:
    return [
        raw_data.alias("raw_data"),
        F.col("fetched_at").alias("loaded_at"),
        F.lit(ERP).alias("source_system"),
    ]
