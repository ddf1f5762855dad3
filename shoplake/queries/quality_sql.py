"""DuckDB SQL reference queries for ``quality``."""

from pyspark.sql.types import NumericType

from shoplake.queries.common_sql import (
    DATE_KEY,
    DELIVERIES,
    ERP_HEADERS,
    ERP_LINES,
    ITEMS,
    LATEST_DELIVERY_ORDER_BY,
    NOW,
    ORDERS,
    SHOP_RECORDS,
    first_row_per_key,
    moment,
    nan_as_null,
    whole,
)
from shoplake.schemas import DOUBLE, INPUT_TABLES, RECORDS


def _kind(json_type: str) -> str:
    return f"""CASE WHEN {json_type} IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower({json_type})
                    WHEN {json_type} = 'VARCHAR' THEN 'string' WHEN {json_type} <> 'NULL' THEN 'number' END"""


def _default_checks_sql(entity: str) -> str:
    column_exprs = [
        nan_as_null(field.name) if field.dataType == DOUBLE else field.name
        for field in RECORDS[entity]
    ]
    return f"""
        SELECT 'shop_{entity}' AS table_name, 'no_duplicate_rows' AS check_name,
               count(*) - count(DISTINCT row({", ".join(RECORDS[entity].names)})) AS found_count
        FROM shop_{entity}
        UNION ALL
        SELECT 'shop_{entity}', 'no_null_values', {" + ".join(f"count(*) - count({expr})" for expr in column_exprs)}
        FROM shop_{entity}
    """


def _column_profile_sql(table: str, column: str) -> str:
    value = (
        f"{column}::DOUBLE"
        if isinstance(INPUT_TABLES[table][column].dataType, NumericType)
        else "NULL::DOUBLE"
    )
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS unique_count,
               avg({value}) AS mean_value, stddev_samp({value} - (SELECT min({value}) FROM {table})) AS std_value,
               min({value}) AS min_value, max({value}) AS max_value
        FROM {table}
    """


VALID_ORDERS = f"""
    WITH complete AS (FROM shop_orders WHERE customer_id NOTNULL AND total_amount NOTNULL AND created_at NOTNULL)
    SELECT id AS order_id, customer_id, created_at AS order_date, status, total_amount, arrival_no
    FROM {first_row_per_key("complete", LATEST_DELIVERY_ORDER_BY)}
    WHERE total_amount >= 0 AND created_at <= {NOW}
"""

VALIDATE_ENTITY_CONTRACTS = """
    WITH required(contract_name, table_name, strict, lenient, mistyped) AS (VALUES
        ('orders', 'orders', ['id', 'customer_id', 'total_amount'], ['status', 'created_at'], ''),
        ('nested_orders', 'orders', ['id', 'status', 'total'], ['customer', 'created_at'], ''),
        ('customers', 'customers', ['id', 'email'], ['first_name', 'last_name', 'created_at'], ''),
        ('products', 'products', ['id', 'name', 'price'], ['sku', 'created_at'], ''),
        ('nested_products', 'products', ['id', 'name'], ['sku', 'price', 'created_at'], 'price')
    ),
    counted AS (
        SELECT 'orders' AS table_name, count(*) AS size, count(*) - count(COLUMNS(*)) AS "\\0" FROM shop_orders
        UNION ALL BY NAME
        SELECT 'customers' AS table_name, count(*) AS size, count(*) - count(COLUMNS(*)) AS "\\0" FROM shop_customers
        UNION ALL BY NAME
        SELECT 'products' AS table_name, count(*) AS size, count(*) - count(COLUMNS(*)) AS "\\0" FROM shop_products
    ),
    fields AS (
        SELECT r.*, size, (to_json(counted) ->> field_name)::BIGINT AS null_count
        FROM (SELECT *, unnest(strict || lenient) AS field_name FROM required) r JOIN counted USING (table_name)
    )
    SELECT contract_name, field_name, null_count IS NOT NULL AS is_present,
           if(is_present, field_name <> mistyped, NULL) AS type_matches, null_count,
           CASE WHEN size = 0 THEN 'warning'
                WHEN NOT is_present OR (null_count > 0 AND list_contains(strict, field_name)) THEN 'error'
                WHEN type_matches THEN 'ok' ELSE 'warning' END AS verdict
    FROM fields
"""

DEFAULT_QUALITY_CHECKS = f"""
    SELECT *, found_count = 0 AS passed,
           (count(*) FILTER (found_count > 0) OVER (PARTITION BY table_name))::INT AS checks_failed
    FROM ({" UNION ALL ".join(map(_default_checks_sql, RECORDS))})
"""

PROFILE_ORDERS = f"""
    SELECT * EXCLUDE (table_name), coalesce(100 * null_count / nullif(row_count, 0), 0) AS null_percentage,
           coalesce(100 * sum(null_count) OVER () / nullif(sum(row_count) OVER (), 0), 0) AS table_null_percentage
    FROM ({" UNION ALL ".join(_column_profile_sql("shop_orders", column) for column in INPUT_TABLES["shop_orders"].names)})
"""

EXACT_COLUMN_CARDINALITY = " UNION ALL ".join(f"""
    SELECT 'shop_{entity}' AS table_name, '{column}' AS column_name,
           count({column}) AS non_null_count, count(DISTINCT {column}) AS unique_count
    FROM shop_{entity}
    """ for entity in RECORDS for column in INPUT_TABLES[f"shop_{entity}"].names)

VALIDATE_PAYLOAD_KEYS = f"""
    WITH required AS (
        SELECT endpoint, unnest(keys) AS required_key
        FROM (VALUES ('orders', ['id', 'customer_id', 'status', 'total_amount', 'created_at']),
                     ('customers', ['id', 'email', 'first_name', 'last_name', 'created_at']),
                     ('products', ['id', 'name', 'sku', 'price', 'created_at'])) t(endpoint, keys)
    ),
    checked AS (
        SELECT *, NOT list_contains(json_keys(record), required_key) AS lacking
        FROM required LEFT JOIN {SHOP_RECORDS} USING (endpoint)
    )
    SELECT endpoint, required_key, count(pos) AS record_count, count(*) FILTER (lacking) AS missing_count,
           count(DISTINCT response_no) FILTER (lacking) AS responses_affected
    FROM checked GROUP BY 1, 2
"""

SCHEMA_DRIFT = f"""
    WITH fields AS (
        SELECT extracted_at < '2024-07-01' AS is_old, try_cast(raw_data AS JSON) AS record,
               unnest(json_keys(record)) AS field_name
        FROM raw_orders
    ),
    kinds AS (SELECT DISTINCT is_old, field_name, {_kind("json_type(record, '/' || field_name)")} AS kind FROM fields),
    listed AS (
        SELECT is_old, field_name, coalesce(string_agg(kind, ',' ORDER BY kind), '') AS types FROM kinds GROUP BY 1, 2
    )
    SELECT field_name, max(types) FILTER (is_old) AS old_types, max(types) FILTER (NOT is_old) AS new_types,
           CASE WHEN old_types IS NULL THEN 'added' WHEN new_types IS NULL THEN 'removed'
                WHEN nullif(old_types, '') <> nullif(new_types, '') THEN 'retyped' ELSE 'same' END AS drift
    FROM listed GROUP BY 1
"""

QUALITY_RULE_SUITE = f"""
    WITH fields AS (
        SELECT {whole("record", "id")} AS id, {moment("record", "created_at")} AS created_at,
               {_kind("json_type(record, '$.id')")} AS id_kind,
               {_kind("json_type(record, '$.status')")} AS status_kind,
               {_kind("json_type(record, '$.customer')")} AS customer_kind,
               {_kind("json_type(record, '$.total')")} AS total_kind,
               {_kind("json_type(record, '$.created_at')")} AS created_kind
        FROM (SELECT try_cast(raw_data AS JSON) AS record FROM raw_orders)
    ),
    counted AS (
        SELECT unnest(['no_duplicates', 'no_null_critical_fields', 'valid_data_types', 'date_range_validation'])
                   AS rule_name,
               unnest(['high', 'critical', 'high', 'medium']) AS severity, count(*) AS rows_checked,
               unnest([
                   count(id) - count(DISTINCT id),
                   count(*) FILTER (id_kind IS NULL OR status_kind IS NULL OR total_kind IS NULL),
                   count(*) FILTER (id_kind <> 'number' OR (id_kind = 'number' AND id IS NULL)
                       OR status_kind <> 'string' OR customer_kind <> 'object' OR total_kind <> 'object'
                       OR (created_kind IS NOT NULL AND created_at IS NULL)),
                   count(*) FILTER (created_at < '2020-01-01' OR created_at > {NOW})
               ]) AS violations
        FROM fields
    )
    SELECT *, violations = 0 AS passed FROM counted
"""

RECONCILE_LAYERS = f"""
    WITH counted AS (
        SELECT load_date,
               (SELECT count(*) FROM shop_orders WHERE loaded_at::DATE <= load_date) AS bronze_rows,
               (SELECT count(*) FROM {ORDERS} WHERE loaded_at::DATE <= load_date) AS silver_rows,
               (SELECT count(*) FROM {ORDERS} WHERE loaded_at::DATE <= load_date
                    AND (created_at IS NULL OR year(created_at) BETWEEN 2020 AND 2030)) AS gold_rows
        FROM (SELECT DISTINCT loaded_at::DATE AS load_date FROM shop_orders)
    )
    SELECT *, bronze_rows - silver_rows AS silver_lost, silver_rows - gold_rows AS gold_lost,
           100 * silver_rows / bronze_rows AS match_rate,
           silver_rows >= 0.9 * bronze_rows AS silver_ok, gold_rows >= 0.9 * silver_rows AS gold_ok
    FROM counted
"""

DUPLICATE_KEYS = f"""
    SELECT 'shop_' || entity AS table_name, id,
           count(*) AS duplicate_count, count(DISTINCT arrival_no) AS delivery_count
    FROM {DELIVERIES} GROUP BY 1, 2 HAVING duplicate_count > 1
"""

ORPHAN_KEYS = f"""
    WITH orphans AS (
        SELECT 'order_customer' AS constraint_name, customer_id AS orphan_key
        FROM {ORDERS} ANTI JOIN shop_customers c ON customer_id = c.id
        UNION ALL SELECT 'order_date', {DATE_KEY} FROM {ORDERS} WHERE year(created_at) NOT BETWEEN 2020 AND 2030
        UNION ALL SELECT 'item_product', product_id FROM {ITEMS} ANTI JOIN shop_products ON product_id = id
        UNION ALL SELECT 'erp_line_order', {whole("record", "order_id")}
        FROM {ERP_LINES} ANTI JOIN {ERP_HEADERS} ON {whole("record", "order_id")} = {whole("header", "order_id")}
    )
    SELECT constraint_name, orphan_key, count(*) AS child_rows FROM orphans WHERE orphan_key IS NOT NULL GROUP BY 1, 2
"""

NULL_RATE_METRICS = f"""
    SELECT taken::DATE AS metric_date, 'null_customer_pct' AS metric_name, count(id) AS order_count,
           ((20000 * (count(id) - count(customer_id)) + count(id)) // nullif(2 * count(id), 0)) * 0.01 AS metric_value,
           5.00 AS threshold_value, if(metric_value > 5, 'FAIL', 'PASS') AS status
    FROM generate_series(TIMESTAMP '2024-12-01 02:00:00', {NOW}, INTERVAL 1 DAY) days(taken)
    LEFT JOIN {ORDERS} ON loaded_at <= taken AND created_at >= taken - INTERVAL 24 HOUR
    GROUP BY taken
"""

CALENDAR_COVERAGE = f"""
    SELECT DATE '2020-01-01' AS earliest_date, DATE '2030-12-31' AS latest_date, 4018::BIGINT AS total_dates,
           min(created_at)::DATE AS first_order_date, max(created_at)::DATE AS last_order_date,
           count(*) FILTER (year(created_at) BETWEEN 2020 AND 2030) AS orders_covered,
           count(*) FILTER (year(created_at) NOT BETWEEN 2020 AND 2030) AS orders_outside,
           count(*) FILTER (created_at IS NULL) AS orders_undated
    FROM {ORDERS}
"""
