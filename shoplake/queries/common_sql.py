"""DuckDB SQL fragments shared by the ``*_sql`` modules, including reusable expressions and subqueries."""

NOW = "TIMESTAMP '2025-01-01 02:00:00'"

_WHITESPACE_PATTERN = r"[\x{09}-\x{0D}\x{85}\p{Z}]"
_NUMBER_PATTERN = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"


def strip(value: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({value}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def text(record: str, path: str) -> str:
    """Return SQL that extracts a JSON value as a string."""
    return f"json_extract_string({record}, '$.{path}')"


def number(record: str, path: str, sql_type: str = "DECIMAL(18,2)") -> str:
    """Return SQL that extracts a JSON value as a number."""
    return _cast_if_matches(text(record, path), _NUMBER_PATTERN, sql_type)


def whole(record: str, path: str) -> str:
    """Return SQL that extracts a JSON value as a BIGINT id."""
    return _cast_if_matches(text(record, path), r"-?(0|[1-9]\d*)(\.0+)?", "BIGINT")


def moment(record: str, path: str) -> str:
    """Return SQL that extracts a JSON value as a UTC timestamp."""
    value = text(record, path)
    utc_timestamp = (
        f"timezone('UTC', {_cast_if_matches(value, _TIMESTAMP_PATTERN, 'TIMESTAMPTZ')})"
    )
    return f"if(regexp_matches({value}, '(Z|[+-]..:..)$'), {utc_timestamp}, {_cast_if_matches(value, _TIMESTAMP_PATTERN, 'TIMESTAMP')})"


def day(record: str, path: str) -> str:
    """Return SQL that extracts a JSON value as a date."""
    return _cast_if_matches(text(record, path), r"\d{4}-\d\d-\d\d", "DATE")


def flag(record: str, path: str) -> str:
    """Return SQL that extracts a JSON value as a boolean."""
    return f"CASE WHEN json_type({record}, '$.{path}') = 'BOOLEAN' THEN {text(record, path)} = 'true' END"


def nan_as_null(value: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"if(isnan({value}), NULL, {value})"


def to_cents(amount: str) -> str:
    """Return SQL that converts an amount to integer cents."""
    return f"(({amount})::DECIMAL(30,2) * 100)::HUGEINT"


def mean(value: str) -> str:
    """Return SQL that computes the unrounded mean of a decimal column."""
    return f"sum({value})::DOUBLE / nullif(count({value}), 0)"


def explode_json_array(relation: str, json_text: str, path: str = "$") -> str:
    """Return a subquery that explodes a JSON array into one ``record`` per element, with a 1-based ``pos``."""
    array_query = f"SELECT *, json_extract(try_cast({json_text} AS JSON), '{path}[*]') AS found FROM {relation}"
    return f"(SELECT * EXCLUDE (found), unnest(found) AS record, generate_subscripts(found, 1) AS pos FROM ({array_query}))"


def first_row_per_key(
    relation: str, order_by: str = "loaded_at, arrival_no", key: str = "id"
) -> str:
    """Return a subquery that deduplicates to the first row per non-null key, sorted by ``order_by``."""
    row_number = f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by})"
    return (
        f"(SELECT * FROM {relation} WHERE {key} IS NOT NULL QUALIFY {row_number} = 1)"
    )


def _cast_if_matches(value: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({value}, '{pattern}') THEN try_cast({value} AS {sql_type}) END"


FULL_NAME = strip("concat_ws(' ', first_name, last_name)")
EMAIL = f"lower({strip('email')})"
STATUS = f"upper({strip('status')})"
DATE_KEY = "strftime(created_at, '%Y%m%d')::INT"
ITEMS_COUNT = "coalesce(json_array_length(try_cast(items_json AS JSON)), 0)::INT"

LATEST_CUSTOMER_ORDER_BY = (
    "created_at DESC NULLS LAST, updated_at DESC NULLS LAST, arrival_no DESC"
)
LATEST_DELIVERY_ORDER_BY = "loaded_at DESC, arrival_no DESC"

ORDERS = first_row_per_key("shop_orders")
PRODUCTS = first_row_per_key("shop_products")
CUSTOMERS = first_row_per_key("shop_customers", LATEST_CUSTOMER_ORDER_BY)

NAMED_CUSTOMERS = (
    f"(SELECT * REPLACE ({EMAIL} AS email), {FULL_NAME} AS full_name FROM {CUSTOMERS})"
)

DELIVERIES = """(
    SELECT 'orders' AS entity, arrival_no, loaded_at, id, updated_at FROM shop_orders
    UNION ALL SELECT 'customers', arrival_no, loaded_at, id, updated_at FROM shop_customers
    UNION ALL SELECT 'products', arrival_no, loaded_at, id, updated_at FROM shop_products
)"""

ITEMS = f"""(
    SELECT id AS order_id, created_at, discount_amount, tax_amount, pos,
           {whole("record", "product_id")} AS product_id, {number("record", "quantity", "INT")} AS quantity,
           {number("record", "price")} AS price, {number("record", "total")} AS total
    FROM {explode_json_array(ORDERS, "items_json")}
)"""

SHOP_RECORDS = explode_json_array(
    "api_pages WHERE source_system = 'SHOP' AND http_status = 200", "body", "$.data"
)

ERP_HEADERS = """(
    SELECT response_no, fetched_at, json_extract(try_cast(body AS JSON), '$.order') AS header
    FROM erp_responses
    WHERE http_status = 200 AND json_type(header) = 'OBJECT' AND len(json_keys(header)) > 0
)"""

ERP_LINES = explode_json_array(
    "erp_responses WHERE http_status = 200", "body", "$.order_lines"
)

ERP_ORDERS = first_row_per_key(
    f"""(
        SELECT *, {whole("header", "order_id")} AS id FROM {ERP_HEADERS}
        WHERE {text("header", "order_name")} IS NOT NULL
    )""",
    "fetched_at, response_no",
)
