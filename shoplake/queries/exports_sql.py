"""DuckDB reference SQL for the ``exports`` queries."""

from shoplake.queries.common_sql import CUSTOMERS, ORDERS

TABLE_WRITE_MODES = """
    SELECT date_trunc('month', created_at)::DATE AS order_month,
           count(*) AS row_count, sum(total_amount) AS total_amount
    FROM shop_orders WHERE loaded_at >= '2024-01-01' GROUP BY 1
"""

EXTERNAL_DATABASE_COPY = f"""
    SELECT id AS order_id, created_at AS order_date, status, customer_id, customer_name, notes, total_amount
    FROM {ORDERS} WHERE created_at >= '2024-01-01'
"""

EXPORT_RECORDS_JSON = f"""
    SELECT id, first_name, last_name, email, birthday, created_at, notes,
           if(json_type(parsed) = 'ARRAY', json_array_length(parsed), NULL)::INT AS address_count,
           json_extract_string(parsed, '$[0].city') AS first_city
    FROM (SELECT *, try_cast(addresses AS JSON) AS parsed FROM {CUSTOMERS})
"""
