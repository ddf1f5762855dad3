"""Paginated feed definitions and helpers to extract records from their pages.

To add a feed, just define a ``Feed``: the paginated reader and the landing jobs take it as an
argument.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from shoplake import schemas
from shoplake.functions.json_values import (
    get_raw_json_elements,
    get_variant_array,
    is_object,
    key_path,
    read_record,
    read_value,
    with_parsed_json,
)

HTTP_OK = 200


@dataclass(frozen=True)
class Feed:
    """Configuration for a paginated endpoint.

    ``has_more`` takes the parsed body and a full-page flag, and returns whether there is a next page.
    ``paths`` gives JSON paths for the ``schema`` fields that are not top-level keys of the same name.
    ``nested`` lists the fields kept as JSON strings, and ``key`` is the record's primary key.

    ``headers`` are sent with every request. ``paging`` names the page number and page size parameters,
    which are sent in the query string of a GET or the JSON body of a POST.
    """

    source_system: str
    endpoint: str
    records_path: str
    has_more: Callable[[Column, Column], Column]
    schema: StructType
    paths: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    nested: Sequence[str] = ()
    key: str = "id"
    method: str = "GET"
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    paging: tuple[str, str] = ("page", "per_page")

    def __post_init__(self) -> None:
        if self.method not in ("GET", "POST"):
            raise ValueError(
                f"unknown request method {self.method!r}; expected GET or POST"
            )

    def own(self, responses: DataFrame) -> DataFrame:
        """Filter a response log to this feed's source system and endpoint."""
        return responses.filter(
            (F.col("source_system") == self.source_system)
            & (F.col("endpoint") == self.endpoint)
        )

    def fields(self, record: Column | str) -> list[Column]:
        """Extract typed columns from a parsed record."""
        return read_record(record, self.schema, self.paths, self.defaults)

    def nested_fields(self, record_json: Column | str) -> dict[str, Column]:
        """Extract a record's nested fields as JSON strings, preserving the original key order."""
        return {
            name: F.get_json_object(record_json, self.paths.get(name, key_path(name)))
            for name in self.nested
        }


def flag_or_full_page(body: Column, is_full: Column) -> Column:
    """Shop pagination: use ``hasMorePages`` if present, otherwise continue after a full page."""
    return F.coalesce(
        read_value(body, "$.pagination.hasMorePages", schemas.FLAG), is_full
    )


def names_next_page(body: Column, is_full: Column) -> Column:
    """Marketplace pagination: continue while ``next_page`` is not null."""
    return read_value(body, "$.next_page", schemas.TEXT).isNotNull()


SHOP = "SHOP"
SHOP_RECORDS_PATH = "$.data"


def _build_shop_feed(entity: str, **options: Mapping | Sequence) -> Feed:
    return Feed(
        SHOP,
        entity,
        SHOP_RECORDS_PATH,
        flag_or_full_page,
        schemas.RECORDS[entity],
        **options,
    )


# The defaults are the values the shop API implies when it omits a key.
SHOP_FEEDS = {
    "orders": _build_shop_feed(
        "orders",
        nested=("shipping_address", "items_json"),
        paths={"items_json": "$.items"},
        defaults={"currency": "SAR"},
    ),
    "customers": _build_shop_feed(
        "customers",
        nested=("addresses",),
        defaults={"mobile_code": "+966", "status": "active"},
    ),
    "products": _build_shop_feed(
        "products",
        nested=("images", "categories", "options"),
        defaults={
            "unlimited_quantity": False,
            "weight_unit": "kg",
            "with_tax": True,
            "is_taxable": True,
            "require_shipping": True,
        },
    ),
}

MARKETPLACE_FEED = Feed(
    source_system="MARKET",
    endpoint="orders",
    records_path="$.result.rows",
    has_more=names_next_page,
    schema=schemas.columns(
        order_no=schemas.LONG,
        placed=schemas.LONG,
        state=schemas.TEXT,
        total_cents=DecimalType(18, 0),
        buyer_email=schemas.TEXT,
    ),
    paths={"buyer_email": "$.buyer.email"},
    key="order_no",
    paging=("page", "limit"),
)


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    """Return the responses with HTTP status 200."""
    return responses.filter(F.col("http_status") == HTTP_OK)


def explode_pages(responses: DataFrame, records_path: str) -> DataFrame:
    """Explode successful responses into one row per record: ``record`` (variant), ``record_text`` and ``position``.

    A page that is not a JSON object yields one row with a null ``position`` and the full body as ``record_text``.
    """
    parsed_df = with_parsed_json(
        filter_successful_responses(responses), "body", "_body"
    ).withColumns(
        {
            "_malformed": F.when(~is_object("_body"), F.coalesce("body", F.lit(""))),
            "_texts": get_raw_json_elements("body", records_path),
        }
    )
    exploded_df = parsed_df.select(
        "*",
        F.posexplode_outer(get_variant_array("_body", records_path)).alias(
            "_index", "record"
        ),
    )
    return exploded_df.filter("_index IS NOT NULL OR _malformed IS NOT NULL").select(
        *(name for name in responses.columns if name != "body"),
        (F.col("_index") + 1).alias("position"),
        "record",
        F.coalesce("_malformed", F.get("_texts", "_index")).alias("record_text"),
    )


def extract_page_records(responses: DataFrame, records_path: str) -> DataFrame:
    """Return the output of ``explode_pages``, excluding malformed pages."""
    return explode_pages(responses, records_path).filter(F.col("position").isNotNull())
