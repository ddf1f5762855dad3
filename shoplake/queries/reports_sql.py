"""DuckDB SQL reference queries for ``reports``."""

from shoplake.queries.common_sql import (
    ERP_ORDERS,
    ITEMS,
    NAMED_CUSTOMERS,
    ORDERS,
    PRODUCTS,
    STATUS,
    to_cents,
    mean,
    number,
    text,
    whole,
)

SALES_OVERVIEW = f"""
    SELECT created_at::DATE AS order_date, currency, count(*) AS total_orders,
           count(DISTINCT customer_id) AS unique_customers,
           sum(amount) AS total_sales, {mean("amount")} AS average_order_value,
           count(*) FILTER ({STATUS} = 'COMPLETED') AS completed_orders,
           count(*) FILTER ({STATUS} = 'PENDING') AS pending_orders,
           count(*) FILTER ({STATUS} = 'CANCELLED') AS cancelled_orders
    FROM {ORDERS} GROUP BY 1, 2
"""

ORDER_DETAILS = f"""
    SELECT o.id AS order_id, reference_id, o.created_at AS order_date, order_status, amount, currency, payment_method,
           c.id AS customer_id, full_name AS customer_name, email AS customer_email,
           city AS customer_city, country AS customer_country, o.updated_at
    FROM (SELECT *, {STATUS} AS order_status FROM {ORDERS}) o
    LEFT JOIN {NAMED_CUSTOMERS} c ON c.id = o.customer_id
"""

PRODUCT_PERFORMANCE = f"""
    SELECT id AS product_id, name AS product_name, sku, price, sale_price, cost_price,
           quantity AS current_stock, {STATUS} AS status,
           if(quantity < 10, if(quantity = 0, 'Out of Stock', 'Low Stock'), 'In Stock') AS stock_status,
           if(sale_price IS NULL, 0, sign(cut) * sign(cents) * ((20000 * abs(cut) + abs(cents)) // (2 * abs(cents))))
               * 0.01 AS discount_percentage,
           ifnull(sale_price, price) AS effective_price
    FROM (SELECT *, nullif({to_cents("price")}, 0) AS cents, cents - {to_cents("sale_price")} AS cut FROM {PRODUCTS})
"""

CUSTOMER_ANALYSIS = f"""
    SELECT c.id AS customer_id, full_name AS customer_name, email, city, country, c.created_at AS registration_date,
           count(o.id) AS total_orders, sum(amount) AS total_spent, {mean("amount")} AS average_order_value,
           min(o.created_at) AS first_order_date, max(o.created_at) AS last_order_date,
           (DATE '2025-01-01' - c.created_at::DATE)::INT AS days_since_registration,
           CASE count(o.id) WHEN 0 THEN 'Inactive' WHEN 1 THEN 'One-Time Buyer'
                ELSE if(count(o.id) < 5, 'Occasional Buyer', 'Regular Customer') END AS customer_segment
    FROM {NAMED_CUSTOMERS} c LEFT JOIN {ORDERS} o ON c.id = o.customer_id
    GROUP BY 1, 2, 3, 4, 5, 6
"""

CUSTOMER_METRICS_MART = f"""
    SELECT c.id AS customer_id, full_name AS customer_name, email, count(o.id) AS total_orders,
           sum(total_amount) AS total_spent, {mean("total_amount")} AS average_order_value,
           min(o.created_at)::DATE AS first_order_date, max(o.created_at)::DATE AS last_order_date,
           (last_order_date - first_order_date)::INT AS customer_lifetime_days, is_active
    FROM (SELECT *, coalesce({STATUS} = 'ACTIVE', false) AS is_active FROM {NAMED_CUSTOMERS}) c
    LEFT JOIN {ORDERS} o ON c.id = o.customer_id
    GROUP BY 1, 2, 3, is_active
"""

PRODUCT_SALES_MART = f"""
    SELECT id AS product_id, name AS product_name, sku, 'General' AS category,
           count(DISTINCT order_id) AS total_orders, sum(i.quantity)::BIGINT AS total_quantity_sold,
           sum(total) AS total_revenue, sum(total)::DOUBLE / nullif(sum(i.quantity), 0) AS average_price,
           p.quantity AS current_stock, coalesce({STATUS} IN ('ACTIVE', 'AVAILABLE', 'IN_STOCK'), false) AS is_active
    FROM {PRODUCTS} p LEFT JOIN {ITEMS} i ON id = i.product_id
    GROUP BY id, name, sku, p.quantity, status
"""

DAILY_REVENUE_MART = f"""
    SELECT created_at::DATE AS revenue_date, payment_method, sum(total_amount) AS daily_revenue,
           count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
           {mean("total_amount")} AS avg_order_value
    FROM {ORDERS} WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

EXACT_UNIQUE_CUSTOMERS = f"""
    SELECT period_kind, date_trunc(period_kind, created_at)::DATE AS period_start,
           count(*) AS order_count, count(DISTINCT customer_id) AS customers
    FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS period_kind FROM {ORDERS})
    WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

DAILY_SALES = f"""
    SELECT created_at::DATE AS full_date, year(created_at)::INT AS year, monthname(created_at) AS month_name,
           count(*) AS order_count, sum(total_amount) AS total_sales, {mean("total_amount")} AS avg_order_value
    FROM {ORDERS} WHERE year(created_at) BETWEEN 2020 AND 2030 GROUP BY 1, 2, 3
"""

YEAR_ORDERS_SLICE = f"""
    SELECT o.id AS order_id, full_name AS customer_name, o.created_at::DATE AS full_date, total_amount
    FROM {ORDERS} o JOIN {NAMED_CUSTOMERS} c ON c.id = o.customer_id
    WHERE year(o.created_at) = 2024
"""

SALES_BY_CUSTOMER = f"""
    SELECT full_name, count(*) AS total_orders, sum(total_amount) AS total_sales,
           row_number() OVER (ORDER BY total_sales DESC NULLS LAST, full_name) AS sales_rank
    FROM {ORDERS} o JOIN {NAMED_CUSTOMERS} c ON c.id = o.customer_id GROUP BY 1
"""

TOP_CUSTOMERS = f"SELECT * FROM ({SALES_BY_CUSTOMER}) WHERE sales_rank <= 5"

TOP_PRODUCTS = f"""
    SELECT (row_number() OVER (ORDER BY count(DISTINCT order_id) DESC, name NULLS LAST, sku NULLS LAST))::INT
               AS product_rank,
           name AS product_name, sku, count(DISTINCT order_id) AS order_count
    FROM {ITEMS} JOIN {PRODUCTS} ON id = product_id
    GROUP BY name, sku ORDER BY product_rank LIMIT 10
"""

TOP_CITIES = f"""
    WITH placed AS (SELECT {text("try_cast(shipping_address AS JSON)", "city")} AS city, total_amount FROM {ORDERS}),
    leaders AS (
        SELECT city, row_number() OVER (ORDER BY sum(total_amount) DESC NULLS LAST, city) AS place
        FROM placed WHERE city IS NOT NULL GROUP BY city QUALIFY place <= 4
    )
    SELECT coalesce(place, 5)::INT AS city_rank, coalesce(leaders.city, 'Other') AS city,
           count(*) AS order_count, sum(total_amount) AS total_sales
    FROM placed LEFT JOIN leaders ON placed.city = leaders.city GROUP BY 1, 2
"""

MONTHLY_REVENUE_GROWTH = f"""
    WITH months AS (
        SELECT currency, date_trunc('month', created_at)::DATE AS month_start,
               count(*) AS order_count, sum(amount) AS revenue
        FROM {ORDERS} WHERE created_at IS NOT NULL GROUP BY 1, 2
    )
    SELECT m.*, (m.revenue - p.revenue)::DOUBLE / nullif(p.revenue, 0) AS revenue_growth,
           (m.order_count - p.order_count) / p.order_count AS order_growth
    FROM months m
    LEFT JOIN months p
        ON p.currency IS NOT DISTINCT FROM m.currency AND p.month_start + INTERVAL 1 MONTH = m.month_start
"""

SALES_KPIS = f"""
    SELECT coalesce(sum(total_orders), 0)::BIGINT AS total_orders, sum(total_sales) AS total_sales,
           coalesce(sum(completed_orders), 0)::BIGINT AS completed_orders,
           coalesce(sum(pending_orders), 0)::BIGINT AS pending_orders,
           coalesce(sum(cancelled_orders), 0)::BIGINT AS cancelled_orders,
           coalesce(sum(unique_customers), 0)::BIGINT AS customer_days,
           avg(average_order_value) AS mean_daily_order_value,
           sum(total_sales)::DOUBLE / (SELECT nullif(count(DISTINCT id), 0) FROM shop_customers)
               AS customer_lifetime_value
    FROM ({SALES_OVERVIEW})
"""

CUSTOMER_DISTRIBUTION = f"""
    SELECT if(grouping(city) = 1, 'segment', 'city') AS breakdown, coalesce(customer_segment, city) AS group_name,
           count(*) AS customer_count, sum(total_orders)::BIGINT AS order_count, sum(total_spent) AS total_spent
    FROM ({CUSTOMER_ANALYSIS}) GROUP BY GROUPING SETS (customer_segment, city)
"""

ERP_SHOP_RECONCILIATION = f"""
    WITH erp AS (
        SELECT id AS erp_order_id, {whole("header", "shop_order_id")} AS shop_order_id,
               {number("header", "order_amount_total")} AS erp_total
        FROM {ERP_ORDERS}
    )
    SELECT erp.*, total_amount AS shop_total, erp_total - total_amount AS difference,
           CASE WHEN shop_order_id IS NULL THEN 'no_link' WHEN id IS NULL THEN 'not_in_shop'
                WHEN difference IS NULL THEN 'amount_missing' WHEN difference = 0 THEN 'match'
                ELSE 'amount_differs' END AS outcome
    FROM erp LEFT JOIN {ORDERS} ON id = shop_order_id
"""

CUSTOMER_COHORT_RETENTION = f"""
    WITH dated AS (
        SELECT *, date_trunc('month', min(created_at) OVER (PARTITION BY customer_id))::DATE AS cohort_month
        FROM {ORDERS} WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
    ),
    sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY 1)
    SELECT cohort_month, date_diff('month', cohort_month, created_at)::INT AS months_since, cohort_size,
           count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
           sum(amount) AS revenue
    FROM dated JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
"""

MONTHLY_PRODUCT_PROFIT = f"""
    WITH costs AS (
        SELECT id, updated_at, last(cost_price ORDER BY arrival_no) AS cost_price
        FROM shop_products WHERE updated_at IS NOT NULL GROUP BY 1, 2
    ),
    priced AS (
        SELECT *, quantity * cost_price AS item_cost, item_cost + total IS NOT NULL AS costed
        FROM {ITEMS} ASOF LEFT JOIN costs ON product_id = id AND created_at >= updated_at
        WHERE created_at IS NOT NULL AND product_id IS NOT NULL
    )
    SELECT date_trunc('month', created_at)::DATE AS month_start, product_id,
           count(*) AS item_count, count(*) FILTER (costed) AS costed_items,
           sum(total) FILTER (costed) AS revenue, sum(item_cost) FILTER (costed) AS cost, revenue - cost AS profit
    FROM priced GROUP BY 1, 2
"""

SQL_STEP_BATCH = f"""
    WITH large AS (SELECT * FROM {ORDERS} WHERE total_amount >= 500),
    repeating AS (SELECT customer_id FROM large GROUP BY 1 HAVING count(customer_id) >= 2)
    SELECT 1 AS step_no, 'first_orders' AS step_name, count(DISTINCT id) AS row_count FROM shop_orders
    UNION ALL SELECT 2, 'large_orders', count(*) FROM large
    UNION ALL SELECT 3, 'repeat_buyers', count(*) FROM repeating
    UNION ALL SELECT 4, 'known_buyers', count(*) FROM repeating WHERE customer_id IN (SELECT id FROM shop_customers)
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
    WITH bought AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
        FROM (SELECT DISTINCT order_id, product_id FROM {ITEMS} WHERE product_id IS NOT NULL)
    )
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
           a.orders AS orders_a, b.orders AS orders_b,
           pair_orders / orders_a AS confidence_a_to_b, pair_orders / orders_b AS confidence_b_to_a,
           pair_orders * (SELECT count(DISTINCT order_id) FROM bought) / (orders_a * orders_b) AS lift
    FROM bought a JOIN bought b USING (order_id) WHERE a.product_id < b.product_id GROUP BY 1, 2, 4, 5
    HAVING count(*) >= 2
"""
