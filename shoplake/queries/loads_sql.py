"""DuckDB SQL equivalents of the ``loads`` queries."""

from shoplake.queries.cleaning_sql import SILVER_ERP_LINES_LOAD
from shoplake.queries.common_sql import (
    DATE_KEY,
    DELIVERIES,
    EMAIL,
    ERP_HEADERS,
    ERP_LINES,
    ERP_ORDERS,
    ITEMS,
    ITEMS_COUNT,
    LATEST_DELIVERY_ORDER_BY,
    LATEST_CUSTOMER_ORDER_BY,
    NOW,
    ORDERS,
    SHOP_RECORDS,
    STATUS,
    first_row_per_key,
    mean,
    moment,
    number,
    strip,
    text,
    whole,
)

WAREHOUSE_REFRESH = f"""
    WITH offered AS (
        SELECT 1 AS run_no, entity, id, loaded_at, arrival_no, 0 AS pos FROM {DELIVERIES} WHERE entity <> 'orders'
        UNION ALL BY NAME
        SELECT 1 AS run_no, 'orders' AS entity, 0 AS pos, * FROM shop_orders
        UNION ALL BY NAME
        SELECT 2 AS run_no, endpoint AS entity, {whole("record", "id")} AS id,
               fetched_at AS loaded_at, response_no AS arrival_no, pos,
               {number("record", "total_amount")} AS total_amount,
               {text("record", "payment_method")} AS payment_method,
               {text("record", "shipping_method")} AS shipping_method
        FROM {SHOP_RECORDS}
    ),
    winners AS (
        SELECT * FROM offered WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY run_no, loaded_at, arrival_no, pos) = 1
    ),
    stored AS (
        SELECT entity, run_no, total_amount FROM winners
        UNION ALL SELECT 'payment', min(run_no), NULL FROM winners GROUP BY payment_method HAVING payment_method NOTNULL
        UNION ALL
        SELECT 'shipping', min(run_no), NULL FROM winners GROUP BY shipping_method HAVING shipping_method NOTNULL
        UNION ALL SELECT 'days', 1, NULL FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY)
    ),
    tables AS (
        SELECT entity, unnest(names) AS table_name
        FROM (VALUES ('orders', ['bronze_orders', 'silver_orders', 'fact_orders']),
                     ('customers', ['bronze_customers', 'silver_customers', 'dim_customers']),
                     ('products', ['bronze_products', 'silver_products', 'dim_products']),
                     ('payment', ['dim_payment_method']),
                     ('shipping', ['dim_shipping_method']),
                     ('days', ['dim_date'])) t(entity, names)
    )
    SELECT t.run_no, table_name, count(*) FILTER (s.run_no = t.run_no) AS rows_added,
           count(s.run_no) AS rows_stored, sum(total_amount) AS total_amount
    FROM (SELECT *, unnest([1, 2]) AS run_no FROM tables) t
    LEFT JOIN stored s ON s.entity = t.entity AND s.run_no <= t.run_no
    GROUP BY t.run_no, table_name
"""

_EARLY_CUSTOMERS = "(SELECT * FROM shop_customers WHERE loaded_at < '2024-07-01')"

SCHEDULED_DAILY_LOAD = f"""
    WITH offered AS (
        SELECT 1 AS run_no, id, {EMAIL} AS email FROM {first_row_per_key(_EARLY_CUSTOMERS, LATEST_CUSTOMER_ORDER_BY)}
        UNION ALL SELECT 2, id, {EMAIL} FROM {first_row_per_key("shop_customers", LATEST_CUSTOMER_ORDER_BY)}
    )
    SELECT o.id AS order_id, o.run_no, {DATE_KEY} AS order_date_key, c.id AS customer_id, c.email AS customer_email,
           payment_method, shipping_method, total_amount
    FROM (SELECT *, if(loaded_at < '2024-07-01', 1, 2) AS run_no FROM {ORDERS}) o
    LEFT JOIN {first_row_per_key("offered", "run_no")} c ON c.id = o.customer_id AND c.run_no <= o.run_no
"""

_LATEST_VERSION_ORDER_BY = f"updated_at DESC NULLS LAST, {LATEST_DELIVERY_ORDER_BY}"

DAILY_LOAD_WITH_UPDATES = f"""
    SELECT o.id AS order_id, {DATE_KEY} AS order_date_key, {STATUS} AS order_status,
           c.id AS customer_id, c.email AS customer_email, payment_method, total_amount
    FROM {first_row_per_key("shop_orders", _LATEST_VERSION_ORDER_BY)} o
    LEFT JOIN (SELECT id, {EMAIL} AS email FROM {first_row_per_key("shop_customers", _LATEST_VERSION_ORDER_BY)}) c ON c.id = customer_id
"""

ERP_LOAD = f"""
    WITH attempts AS (
        SELECT * FROM erp_responses QUALIFY row_number() OVER (PARTITION BY order_name ORDER BY response_no) <= 3
    )
    SELECT * FROM (
        WITH erp_responses AS {first_row_per_key("(FROM attempts WHERE http_status = 200)", "response_no", "order_name")}
        SELECT 'bronze_erp_orders' AS table_name, count(*) AS rows_added FROM {ERP_HEADERS}
        UNION ALL SELECT 'bronze_erp_lines', count(*) FROM {ERP_LINES}
        UNION ALL SELECT 'silver_erp_orders', count(*) FROM {ERP_ORDERS}
        UNION ALL SELECT 'silver_erp_lines', count(*) FROM ({SILVER_ERP_LINES_LOAD})
    )
"""

LAYER_FRESHNESS = f"""
    SELECT 'bronze' AS layer, count(*) AS row_count,
           max(if(loaded_at < '2024-07-01', TIMESTAMP '2024-07-01', {NOW})) AS last_run
    FROM shop_orders
    UNION ALL
    SELECT unnest(['silver', 'gold']), count(*), max(TIMESTAMP '2024-07-01')
    FROM {ORDERS} WHERE loaded_at < '2024-07-01'
"""

RAW_ORDERS_TO_SALES_SUMMARY = f"""
    WITH shredded AS (
        SELECT extracted_at, arrival_no, {whole("record", "id")} AS id, {whole("record", "customer.id")} AS customer_id,
               {text("record", "status")} AS status, {number("record", "total.amount")} AS amount,
               {moment("record", "created_at")} AS created_at
        FROM (SELECT *, try_cast(raw_data AS JSON) AS record FROM raw_orders)
    )
    SELECT created_at::DATE AS summary_date, count(*) AS total_orders, sum(amount) AS total_revenue,
           count(DISTINCT customer_id) AS total_customers, {mean("amount")} AS average_order_value,
           count(*) FILTER ({STATUS} = 'COMPLETED') AS total_products_sold
    FROM {first_row_per_key("shredded", "extracted_at, arrival_no")}
    WHERE created_at IS NOT NULL
    GROUP BY 1
"""

SQL_LAYER_PROMOTION = f"""
    SELECT id AS order_id, customer_id, 1::BIGINT AS product_id, created_at AS order_date, 1 AS quantity,
           amount AS unit_price, amount AS total_amount, currency, status, payment_method,
           if(loaded_at < '2024-07-01', TIMESTAMP '2024-07-01', {NOW}) AS promoted_at
    FROM {ORDERS}
"""

PUBLISH_BI_VIEWS = f"""
    SELECT 'vw_sales_overview' AS view_name, count(*) AS row_count
    FROM (SELECT DISTINCT created_at::DATE, currency FROM {ORDERS})
    UNION ALL SELECT 'vw_order_details', count(DISTINCT id) FROM shop_orders
    UNION ALL SELECT 'vw_product_performance', count(DISTINCT id) FROM shop_products
    UNION ALL SELECT 'vw_customer_analysis', count(DISTINCT id) FROM shop_customers
"""

WAREHOUSE_STATS = f"""
    SELECT (SELECT count(*) FROM shop_orders) AS bronze_orders,
           (SELECT count(*) FROM shop_customers) AS bronze_customers,
           (SELECT count(*) FROM shop_products) AS bronze_products,
           count(*) AS silver_orders,
           (SELECT count(DISTINCT id) FROM shop_customers) AS silver_customers,
           (SELECT count(DISTINCT id) FROM shop_products) AS silver_products,
           (SELECT count(DISTINCT id) FROM shop_customers) AS gold_dim_customers,
           (SELECT count(DISTINCT id) FROM shop_products) AS gold_dim_products,
           count(*) AS gold_fact_orders,
           coalesce(sum(amount), 0) AS total_sales, coalesce({mean("amount")}, 0) AS avg_order_value
    FROM {ORDERS}
"""

WAREHOUSE_HEALTH = f"""
    WITH stamps AS (
        SELECT 'bronze' AS layer, entity, loaded_at FROM {DELIVERIES}
        UNION ALL
        SELECT unnest(['silver', 'gold']), entity, min(loaded_at) FROM {DELIVERIES} WHERE id NOTNULL GROUP BY entity, id
    ),
    tables AS (
        SELECT layer, unnest(['orders', 'customers', 'products']) AS entity
        FROM (SELECT unnest(['bronze', 'silver', 'gold']) AS layer)
    )
    SELECT layer, t.entity AS entity_name, count(loaded_at) AS record_count, max(loaded_at) AS last_load,
           (SELECT max(updated_at) FROM {DELIVERIES} d WHERE d.entity = t.entity) AS watermark,
           if(count(loaded_at) > 0, 'healthy', 'no_data') AS status,
           if(min(count(loaded_at)) OVER () > 0, 'healthy', 'warning') AS overall_status
    FROM tables t LEFT JOIN stamps USING (layer, entity)
    GROUP BY layer, t.entity
"""

INCREMENTAL_REFRESH = f"""
    WITH taken AS (
        SELECT *, 1 + (loaded_at >= '2024-12-01')::INT + (loaded_at >= '2025-01-01')::INT AS run,
               id IS NOT NULL AND row_number() OVER (PARTITION BY entity, id ORDER BY loaded_at, arrival_no) = 1 AS wins
        FROM (SELECT DISTINCT * FROM {DELIVERIES})
    ),
    runs AS (
        SELECT *, (SELECT max(updated_at) FROM taken WHERE entity = entity_name AND run < run_no) AS previous
        FROM unnest([1, 2, 3]) r(run_no), unnest(['orders', 'customers', 'products']) e(entity_name)
    )
    SELECT run_no, entity_name, count(*) FILTER (run = run_no) AS deliveries,
           count(*) FILTER (run = run_no AND id IS NULL) AS rejected,
           count(*) FILTER (run = run_no AND wins) AS rows_added,
           count(*) FILTER (run = run_no AND wins AND updated_at < previous - INTERVAL 1 HOUR) AS late_added,
           max(updated_at) AS watermark, count(*) FILTER (wins) AS gold_rows,
           if(entity_name = 'orders', coalesce(sum(items) FILTER (wins), 0), NULL)::BIGINT AS item_rows
    FROM runs LEFT JOIN taken ON entity = entity_name AND run <= run_no
    LEFT JOIN (SELECT id, {ITEMS_COUNT} AS items FROM {ORDERS}) USING (id) GROUP BY 1, 2
"""

_LATEST_VERSION_ORDER_BY = f"updated_at DESC NULLS LAST, {LATEST_DELIVERY_ORDER_BY}"

LIVE_BI_VIEWS = f"""
    WITH spend AS (
        SELECT customer_id AS id, count(*) AS orders, sum(amount) AS total_spent
        FROM {first_row_per_key("shop_orders", _LATEST_VERSION_ORDER_BY)} GROUP BY 1
    )
    SELECT 'customers' AS entity_name, id AS entity_id, created_at, first_name, last_name, mobile,
           upper({strip("gender")}) AS gender, coalesce(orders, 0) AS total_orders, total_spent
    FROM {first_row_per_key("shop_customers", _LATEST_VERSION_ORDER_BY)} LEFT JOIN spend USING (id)
    UNION ALL BY NAME
    SELECT 'products' AS entity_name, id AS entity_id, created_at, name AS product_name, updated_at,
           coalesce(sale_price, price) AS effective_price
    FROM {first_row_per_key("shop_products", _LATEST_VERSION_ORDER_BY)}
"""

PUBLISH_WAREHOUSE_DATABASE = f"""
    WITH o AS {ORDERS},
    published(name, since, amount) AS (
        SELECT 'fact_orders', loaded_at, total_amount FROM o
        UNION ALL SELECT 'fact_order_items', loaded_at, total FROM {ITEMS} JOIN o ON id = order_id
        UNION ALL SELECT 'dim_' || entity, min(loaded_at), NULL FROM {DELIVERIES} WHERE id NOTNULL GROUP BY entity, id
        UNION ALL SELECT 'dim_' || name, min(loaded_at), NULL
        FROM (UNPIVOT o ON payment_method, shipping_method) GROUP BY name, value
        UNION ALL SELECT 'dim_date', '-infinity'::TIMESTAMP, NULL FROM range(DATE '2031-01-01' - DATE '2020-01-01')
        UNION ALL SELECT 'sales_summary', min(loaded_at), NULL FROM o WHERE created_at NOTNULL GROUP BY created_at::DATE
    )
    SELECT run_no, table_name, count(name) AS row_count,
           if(table_name = 'sales_summary',
              (SELECT sum(total_amount) FROM o WHERE created_at NOTNULL AND loaded_at < cut),
              sum(amount)) AS total_amount
    FROM (VALUES (1, TIMESTAMP '2024-07-01'), (2, 'infinity')) r(run_no, cut)
    CROSS JOIN unnest(['dim_date', 'dim_customers', 'dim_products', 'dim_payment_method', 'dim_shipping_method',
                       'fact_orders', 'fact_order_items', 'sales_summary']) t(table_name)
    LEFT JOIN published ON name = table_name AND since < cut GROUP BY run_no, cut, table_name
"""
