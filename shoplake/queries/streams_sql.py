"""DuckDB SQL equivalents of the queries in ``streams``."""

from shoplake.queries.common_sql import ORDERS, STATUS, first_row_per_key, mean

STREAM_ORDER_INGEST = f"""
    SELECT id, arrival_no, loaded_at, status, customer_id, created_at, updated_at, total_amount FROM {ORDERS}
"""

STREAM_SALES_SUMMARY = f"""
    SELECT created_at::DATE AS summary_date, count(*) AS total_orders, sum(total_amount) AS total_revenue,
           count(DISTINCT customer_id) AS total_customers, {mean("total_amount")} AS average_order_value,
           count(*) FILTER ({STATUS} = 'COMPLETED') AS total_products_sold
    FROM {ORDERS} WHERE created_at IS NOT NULL GROUP BY 1
"""

STREAM_ORDER_CHANGES = f"""
    WITH images AS (SELECT * FROM order_changes WHERE operation IN (2, 4))
    SELECT id, start_lsn, seqval, status, customer_id, total_amount, created_at, updated_at
    FROM {first_row_per_key("images", "start_lsn DESC, seqval DESC, operation DESC")}
"""

STREAM_REQUEST_ALERTS = """
    SELECT endpoint, date_trunc('hour', requested_at) AS hour_start, count(*) AS request_count,
           count(*) FILTER (NOT success) AS failed_count, failed_count / request_count AS error_rate,
           CASE WHEN failed_count > 10 THEN 'critical' WHEN failed_count > 0.05 * request_count THEN 'warning'
                ELSE 'ok' END AS alert_level
    FROM (SELECT DISTINCT * FROM request_log) GROUP BY 1, 2
"""
