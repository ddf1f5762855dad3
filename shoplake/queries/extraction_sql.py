"""DuckDB SQL equivalents of the ``extraction`` queries."""

from collections.abc import Callable
from functools import partial

from shoplake.queries.common_sql import (
    ERP_HEADERS,
    ERP_LINES,
    SHOP_RECORDS,
    day,
    explode_json_array,
    first_row_per_key,
    flag,
    moment,
    number,
    text,
    whole,
)

_erp_money = partial(number, sql_type="DECIMAL(15,2)")


def _select_fields(
    extract: Callable[[str, str], str], keys: str, json_column: str = "record"
) -> str:
    return ", ".join(f'{extract(json_column, key)} AS "{key}"' for key in keys.split())


def _select_with_default(
    extract: Callable[[str, str], str], key: str, default: str
) -> str:
    return f"if(json_exists(record, '$.{key}'), {extract('record', key)}, {default}) AS {key}"


def _select_landed_records(endpoint: str) -> str:
    records = f"(SELECT *, {whole('record', 'id')} AS id FROM {SHOP_RECORDS} WHERE endpoint = '{endpoint}')"
    return first_row_per_key(records, "fetched_at, response_no, pos")


EXTRACT_ORDERS = f"""
    SELECT id, {_select_fields(whole, "customer_id")}, {_select_with_default(text, "currency", "'SAR'")},
           {_select_fields(text, "reference_id status customer_name customer_email customer_mobile")},
           {_select_fields(text, "payment_method shipping_method shipping_address notes coupon_code")},
           {text("record", "items")} AS items_json,
           {_select_fields(number, "amount discount_amount tax_amount shipping_cost total_amount")},
           {_select_fields(moment, "created_at updated_at")}, fetched_at AS loaded_at, source_system
    FROM {_select_landed_records("orders")}
"""

EXTRACT_CUSTOMERS = f"""
    SELECT id, {_select_fields(text, "first_name last_name email mobile country city gender avatar addresses notes")},
           {_select_with_default(text, "mobile_code", "'+966'")}, {_select_with_default(text, "status", "'active'")},
           {_select_fields(day, "birthday")}, {_select_fields(moment, "created_at updated_at")},
           fetched_at AS loaded_at, source_system
    FROM {_select_landed_records("customers")}
"""

EXTRACT_PRODUCTS = f"""
    SELECT id, {_select_fields(text, "name description sku status type images categories options")},
           {_select_fields(text, "metadata_title metadata_description")}, {_select_fields(number, "price sale_price cost_price")},
           {number("record", "quantity", "INT")} AS quantity, {number("record", "weight", "DOUBLE")} AS weight,
           {_select_with_default(text, "weight_unit", "'kg'")}, {_select_with_default(flag, "unlimited_quantity", "false")},
           {_select_with_default(flag, "with_tax", "true")}, {_select_with_default(flag, "is_taxable", "true")},
           {_select_with_default(flag, "require_shipping", "true")},
           {_select_fields(moment, "created_at updated_at")}, fetched_at AS loaded_at, source_system
    FROM {_select_landed_records("products")}
"""

EXTRACT_ERP_ORDERS = f"""
    SELECT response_no, {_select_fields(whole, "order_id customer_id shop_store_instance_id", "header")},
           {_select_fields(whole, "shop_order_payment_methods_id shop_order_status_id", "header")},
           {_select_fields(moment, "date_order shop_order_date shop_order_update_date", "header")},
           {_select_fields(_erp_money, "order_amount_untaxed order_amount_tax order_amount_total", "header")},
           {_select_fields(flag, "is_cod shop_order", "header")},
           {_select_fields(text, "company order_state order_name customer_name shop_order_id shop_order_ref_id", "header")},
           {_select_fields(text, "shop_order_complete shop_order_courier_name shop_order_operation", "header")},
           {_select_fields(text, "shop_order_payment_name shop_order_payment_slug shop_order_status_name", "header")},
           {_select_fields(text, "shop_order_ship_to shop_order_ship_to_city shop_order_shipment_id", "header")},
           {_select_fields(text, "shop_order_shipping_number shop_order_shipping_pdf", "header")},
           {_select_fields(text, "shop_order_tracking_link shop_order_tracking_number", "header")},
           header::VARCHAR AS raw_data, fetched_at AS loaded_at, 'ERP' AS source_system
    FROM {ERP_HEADERS}
"""

EXTRACT_ERP_LINES = f"""
    SELECT response_no, pos::INT AS line_position, {_select_fields(whole, "order_line_id order_id")},
           {_select_fields(text, "name product_name product_barcode shop_order_line_id")},
           {_select_fields(_erp_money, "price_without_tax price_with_tax price_unit")},
           {number("record", "qty", "DECIMAL(15,4)")} AS qty, {_select_fields(flag, "shop_order_line")},
           record::VARCHAR AS raw_data, fetched_at AS loaded_at, 'ERP' AS source_system
    FROM {ERP_LINES}
"""

PAGED_API_SCAN = f"""
    WITH RECURSIVE attempts AS (
        SELECT * FROM api_pages WHERE source_system = 'SHOP'
        QUALIFY row_number() OVER (PARTITION BY scan_id, page ORDER BY response_no) <= 3
    ),
    answers AS (
        SELECT scan_id, page, per_page, try_cast(body AS JSON) AS body FROM attempts WHERE http_status = 200
        QUALIFY row_number() OVER (PARTITION BY scan_id, page ORDER BY response_no) = 1
    ),
    usable AS (
        SELECT *, coalesce(json_array_length(body, '$.data'), 0) AS size FROM answers WHERE json_type(body) = 'OBJECT'
    ),
    asked(scan_id, page) AS (
        SELECT DISTINCT scan_id, 1 FROM attempts
        UNION ALL
        SELECT scan_id, page + 1 FROM asked JOIN usable USING (scan_id, page)
        WHERE size > 0 AND coalesce({flag("body", "pagination.hasMorePages")}, size >= per_page)
    ),
    walked AS (SELECT * FROM asked LEFT JOIN usable USING (scan_id, page)),
    scans AS (
        SELECT scan_id, count(body) = count(*) AS succeeded, count(body)::INT AS pages_read FROM walked GROUP BY 1
    ),
    delivered AS (
        SELECT scan_id, true AS succeeded, count(*) AS records, count(DISTINCT {whole("record", "id")}) AS ids
        FROM {explode_json_array("walked", "body", "$.data")} GROUP BY 1
    )
    SELECT scans.*, coalesce(records, 0) AS record_count, coalesce(ids, 0) AS distinct_ids
    FROM scans LEFT JOIN delivered USING (scan_id, succeeded)
"""

ERP_ORDER_LOOKUP = f"""
    WITH attempts AS (
        SELECT *, row_number() OVER (PARTITION BY order_name ORDER BY response_no) AS attempt
        FROM erp_responses QUALIFY attempt <= 3
    ),
    answers AS (
        SELECT order_name, coalesce(min(attempt) FILTER (http_status = 200), count(*))::INT AS attempts_used,
               try_cast(first(body ORDER BY attempt) FILTER (http_status = 200) AS JSON) AS answer
        FROM attempts GROUP BY 1
    )
    SELECT order_name,
           CASE WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'failed'
                WHEN len(json_keys(answer, '$.order')) > 0 THEN 'found' ELSE 'no_header' END AS outcome,
           attempts_used, {whole("answer", "order.order_id")} AS order_id,
           coalesce(json_array_length(answer, '$.order_lines'), 0)::INT AS line_count
    FROM answers
"""

CUSTOM_SOURCE_INGEST = f"""
    SELECT response_no, pos::INT AS record_position, {whole("record", "order_no")} AS order_id,
           make_timestamp({whole("record", "placed")} * 1000000) AS order_date,
           upper({text("record", "state")}) AS order_status,
           ({number("record", "total_cents", "DECIMAL(18,0)")} * 0.01)::DECIMAL(18,2) AS total_amount,
           {text("record", "buyer.email")} AS customer_email
    FROM {explode_json_array("api_pages WHERE source_system = 'MARKET' AND http_status = 200", "body", "$.result.rows")}
"""

CAP_RECORDS_PER_RUN = """
    SELECT arrival_no, loaded_at, (row_number() OVER (PARTITION BY loaded_at ORDER BY arrival_no))::INT AS run_position,
           id, count(*) OVER (PARTITION BY loaded_at) > 1000 AS cut_short
    FROM (SELECT DISTINCT arrival_no, loaded_at, id FROM shop_orders)
    QUALIFY run_position <= 1000
"""

_FEED_RECORDS = explode_json_array(
    """(
        SELECT * FROM asked LEFT JOIN usable USING (source_system, endpoint, scan_id, page)
        QUALIFY bool_and(body IS NOT NULL) OVER (PARTITION BY source_system, endpoint, scan_id)
    )""",
    "records",
)

MULTI_SOURCE_EXTRACT = f"""
    WITH RECURSIVE attempts AS (
        SELECT * REPLACE (try_cast(body AS JSON) AS body), source_system = 'SHOP' AS is_shop FROM api_pages
        WHERE source_system || '/' || endpoint IN ('SHOP/orders', 'SHOP/customers', 'SHOP/products', 'MARKET/orders')
        QUALIFY row_number() OVER (PARTITION BY source_system, endpoint, scan_id, page ORDER BY response_no) <= 3
    ),
    usable AS (
        SELECT *, json_extract(body, if(is_shop, '$.data', '$.result.rows')) AS records,
               coalesce(json_array_length(records), 0) AS size
        FROM attempts WHERE http_status = 200
        QUALIFY row_number() OVER (PARTITION BY source_system, endpoint, scan_id, page ORDER BY response_no) = 1
            AND json_type(body) = 'OBJECT'
    ),
    asked(source_system, endpoint, scan_id, page) AS (
        SELECT DISTINCT source_system, endpoint, scan_id, 1 FROM attempts
        UNION ALL
        SELECT source_system, endpoint, scan_id, page + 1 FROM asked NATURAL JOIN usable
        WHERE size > 0 AND if(is_shop, coalesce({flag("body", "pagination.hasMorePages")}, size >= per_page),
                              {text("body", "next_page")} IS NOT NULL)
    ),
    delivered AS (
        SELECT *, if(is_shop, {whole("record", "id")}, {whole("record", "order_no")}) AS record_id FROM {_FEED_RECORDS}
    )
    SELECT source_system, endpoint, record_id, response_no, pos AS record_position,
           if(is_shop, {text("record", "status")}, {text("record", "state")}) AS status
    FROM delivered WHERE record_id IS NOT NULL
    QUALIFY
        row_number() OVER (PARTITION BY source_system, endpoint, record_id ORDER BY fetched_at, response_no, pos) = 1
"""

# Contract fields are written as "name type", followed by * if non-nullable or ? if optional (may be absent).
CONTRACT_GATED_INGEST = f"""
    WITH contracts(endpoint, fields) AS (VALUES
        ('orders', 'id int *,customer_id int *,status string,total_amount float *,discount_amount float ?'),
        ('customers', 'id int *,email string *,first_name string,last_name string,birthday datetime ?'),
        ('products', 'id int *,name string *,sku string,price float *,quantity int ?,cost_price float ?')
    ),
    rules AS (SELECT endpoint, split(unnest(split(fields || ',created_at datetime', ',')), ' ') AS rule FROM contracts),
    checked AS (
        SELECT *, json_object('v', json_extract(record, '$.' || rule[1])) AS field,
               json_type(record, '$.' || rule[1]) AS kind, kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number
        FROM {SHOP_RECORDS} JOIN rules USING (endpoint)
    )
    SELECT response_no, pos AS record_position, endpoint,
           count(*) FILTER (if(kind IS NULL, rule[-1] <> '?', kind = 'NULL' AND rule[-1] = '*')) AS error_count,
           count(*) FILTER (kind <> 'NULL' AND NOT CASE rule[2]
               WHEN 'int' THEN is_number AND {number("field", "v", "DOUBLE")} % 1 = 0
               WHEN 'float' THEN is_number
               WHEN 'string' THEN kind = 'VARCHAR'
               ELSE {moment("field", "v")} IS NOT NULL END) AS warning_count,
           error_count = 0 AS landed
    FROM checked GROUP BY 1, 2, 3
"""
