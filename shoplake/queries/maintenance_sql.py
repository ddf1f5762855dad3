"""DuckDB SQL equivalents of the ``maintenance`` queries, excluding measured durations."""

from shoplake.queries.common_sql import (
    DELIVERIES,
    LATEST_DELIVERY_ORDER_BY,
    NOW,
    ORDERS,
    first_row_per_key,
)

UPSERT_LATEST_ORDERS = f"""
    SELECT id AS order_id, status, customer_id, created_at AS order_date, total_amount, updated_at,
           CASE WHEN loaded_at < '2024-07-01' THEN 1 WHEN loaded_at < '2024-12-01' THEN 2 ELSE 3 END AS batch_no
    FROM {first_row_per_key("shop_orders", "updated_at DESC NULLS LAST, " + LATEST_DELIVERY_ORDER_BY)}
"""

RELOAD_ORDER_DATES = f"""
    SELECT id AS order_id, reloaded, created_at AS order_date, status, total_amount
    FROM (
        SELECT *, false AS reloaded FROM {ORDERS}
        UNION ALL SELECT *, true FROM {first_row_per_key("shop_orders", LATEST_DELIVERY_ORDER_BY)}
    )
    WHERE reloaded = coalesce(created_at::DATE BETWEEN '2024-11-28' AND '2024-12-02', false)
"""

ARCHIVE_EXPIRED_ROWS = f"""
    WITH aged AS (
        SELECT 'shop_orders' AS table_name, loaded_at AS stamp, loaded_at < {NOW} - INTERVAL 90 DAY AS expired
        FROM shop_orders
        UNION ALL SELECT 'dead_letters', failed_at, failed_at < {NOW} - INTERVAL 30 DAY FROM dead_letters
    )
    SELECT table_name, if(expired, 'archived', 'kept') AS place,
           count(stamp) AS row_count, min(stamp) AS oldest, max(stamp) AS newest
    FROM (VALUES ('shop_orders', true), ('shop_orders', false), ('dead_letters', true), ('dead_letters', false))
         places(table_name, expired)
    LEFT JOIN aged USING (table_name, expired)
    GROUP BY table_name, expired
"""

ADVANCE_WATERMARKS = f"""
    WITH loads AS (
        SELECT entity,
               CASE WHEN loaded_at < '2024-12-01' THEN 1 WHEN loaded_at < '2025-01-01' THEN 2 ELSE 3 END AS made,
               max(updated_at) AS newest, count(DISTINCT arrival_no) AS records
        FROM {DELIVERIES} GROUP BY 1, 2
    )
    SELECT load_no, entity AS entity_name, max(newest) AS last_load_timestamp, arg_max(records, made) AS records_loaded
    FROM (SELECT *, unnest(range(made, 4))::INT AS load_no FROM loads) GROUP BY 1, 2
"""

INCREMENTAL_WINDOW_LOAD = f"""
    SELECT DISTINCT entity AS entity_name, arrival_no, id, updated_at,
           if(entity = 'products', TIMESTAMP '2024-12-02 02:00:00', TIMESTAMP '2024-11-30 23:00:00') AS window_start
    FROM {DELIVERIES}
    WHERE updated_at IS NULL OR updated_at BETWEEN window_start AND {NOW}
"""

ORDERS_CHANGED_SINCE = """
    SELECT DISTINCT arrival_no, id, updated_at, status, customer_id, total_amount
    FROM shop_orders
    WHERE updated_at > '2024-12-01' OR (updated_at = '2024-12-01' AND id > 4270000000)
"""

APPLY_ORDER_CHANGES = f"""
    WITH versions AS (
        SELECT * FROM {first_row_per_key("(SELECT * FROM shop_orders WHERE loaded_at < '2024-12-01')")}
        UNION ALL BY NAME
        SELECT * FROM order_changes WHERE start_lsn > 50000000000 AND operation IN (2, 4)
    )
    SELECT id, status, customer_id, total_amount, created_at, updated_at, start_lsn AS applied_lsn
    FROM {first_row_per_key("versions", "start_lsn DESC NULLS LAST, seqval DESC, operation DESC")}
"""
