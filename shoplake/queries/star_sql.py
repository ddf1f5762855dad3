"""DuckDB SQL reference queries for ``star``, excluding surrogate keys."""

from shoplake.queries.common_sql import (
    DATE_KEY,
    EMAIL,
    FULL_NAME,
    ITEMS,
    ITEMS_COUNT,
    NAMED_CUSTOMERS,
    NOW,
    ORDERS,
    PRODUCTS,
    STATUS,
    to_cents,
)

_VALIDITY_COLUMNS = f"""
    if(created_at < '2024-01-01', TIMESTAMP '2024-01-01', {NOW}) AS effective_date,
    '9999-12-31 00:00:00' AS expiration_date, true AS is_current
"""


def _exclude_late_records_sql(relation: str) -> str:
    return f"""(
        SELECT * FROM {relation} WHERE id IS NOT NULL AND updated_at IS NOT NULL
        WINDOW earlier AS (PARTITION BY id ORDER BY loaded_at, arrival_no ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
        QUALIFY coalesce(updated_at > max(updated_at) OVER earlier, true)
    )"""


def _scd2_versions_sql(relation: str, tracked_cols: str) -> str:
    return f"""(
        SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS next_at,
               coalesce(strftime(next_at, '%Y-%m-%d %H:%M:%S'), '9999-12-31 00:00:00') AS expiration_date,
               next_at IS NULL AS is_current
        FROM (
            SELECT * FROM {_exclude_late_records_sql(relation)}
            QUALIFY [{tracked_cols}] IS DISTINCT FROM lag([{tracked_cols}]) OVER (PARTITION BY id ORDER BY updated_at)
        )
    )"""


def _prorated_amount_sql(amount_col: str) -> str:
    numerator = f"{to_cents(amount_col)} * weight"
    rounded_cents = f"sign({numerator}) * sign(whole) * ((2 * abs({numerator}) + abs(whole)) // (2 * abs(whole)))"
    return f"if(is_last OR whole = 0, 0, {rounded_cents})"


_CUSTOMER_RECORDS = f"(SELECT * REPLACE ({EMAIL} AS email), {FULL_NAME} AS full_name FROM shop_customers)"

DIM_CUSTOMERS_LOAD = f"""
    SELECT id AS customer_id, full_name, email, mobile, country, city, status AS customer_status,
           created_at AS registration_date, {_VALIDITY_COLUMNS}
    FROM {NAMED_CUSTOMERS}
"""

DIM_PRODUCTS_LOAD = f"""
    SELECT id AS product_id, name AS product_name, sku, type AS product_type, {STATUS} AS product_status,
           price AS regular_price, sale_price, cost_price, 'General' AS category, {_VALIDITY_COLUMNS}
    FROM {PRODUCTS}
"""

DIM_METHODS_LOAD = f"""
    WITH used AS (
        SELECT unnest(['payment', 'shipping']) AS method_kind, unnest([payment_method, shipping_method]) AS method_name,
               unnest(['Online', 'Standard']) AS method_type, loaded_at
        FROM {ORDERS}
    )
    SELECT method_kind, method_name, method_type, true AS is_active,
           if(min(loaded_at) < '2024-07-01', TIMESTAMP '2024-07-01', {NOW}) AS created_at
    FROM used WHERE method_name IS NOT NULL GROUP BY 1, 2, 3
"""

DIM_DATE_LOAD = f"""
    WITH days AS (
        SELECT unnest(generate_series(make_date(least(min(year(created_at)), 2020), 1, 1),
                                      make_date(greatest(max(year(created_at)), 2030), 12, 31),
                                      INTERVAL 1 DAY))::DATE AS d
        FROM {ORDERS}
    )
    SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, isodow(d)::INT AS day_of_week,
           dayname(d) AS day_name, day(d)::INT AS day_of_month, dayofyear(d)::INT AS day_of_year,
           week(d)::INT AS week_of_year, month(d)::INT AS month_number, monthname(d) AS month_name,
           quarter(d)::INT AS quarter, year(d)::INT AS year, isodow(d) > 5 AS is_weekend, false AS is_holiday,
           year(d)::INT AS fiscal_year, quarter(d)::INT AS fiscal_quarter
    FROM days
"""

FACT_ORDERS_LOAD = f"""
    SELECT id AS order_id, reference_id,
           if(customer_id IN (SELECT id FROM shop_customers), customer_id, NULL) AS matched_customer_id,
           {DATE_KEY} AS order_date_key, payment_method, shipping_method, {STATUS} AS order_status,
           {ITEMS_COUNT} AS items_count, amount AS subtotal_amount, discount_amount, tax_amount, shipping_cost,
           total_amount, currency, coupon_code, created_at AS order_created_at, updated_at AS order_updated_at
    FROM {ORDERS}
"""

FACT_ORDER_ITEMS_LOAD = f"""
    WITH weighed AS (
        SELECT *, coalesce({to_cents("total")}, 0) AS weight, sum(weight) OVER (PARTITION BY order_id) AS whole,
               pos = max(pos) OVER (PARTITION BY order_id) AS is_last
        FROM {ITEMS}
    ),
    shared AS (SELECT *, {_prorated_amount_sql("discount_amount")} AS discount, {_prorated_amount_sql("tax_amount")} AS tax FROM weighed)
    SELECT order_id, pos::INT AS item_position, product_id,
           coalesce(product_id IN (SELECT id FROM shop_products), false) AS product_known,
           quantity, price AS unit_price,
           if(is_last, discount_amount - sum(discount) OVER same_order * 0.01, 0 * discount_amount + discount * 0.01)
               AS discount_amount,
           if(is_last, tax_amount - sum(tax) OVER same_order * 0.01, 0 * tax_amount + tax * 0.01) AS tax_amount,
           total AS total_amount
    FROM shared WINDOW same_order AS (PARTITION BY order_id)
"""

CUSTOMER_HISTORY_MERGE = f"""
    SELECT id AS customer_id, updated_at AS effective_date, full_name, email, city, expiration_date, is_current
    FROM {_scd2_versions_sql(_CUSTOMER_RECORDS, "full_name, email")}
"""

PRODUCT_PRICE_HISTORY = f"""
    SELECT id AS product_id, updated_at AS effective_date, name AS product_name,
           price AS regular_price, sale_price, cost_price, expiration_date, is_current
    FROM {_scd2_versions_sql("shop_products", "price, sale_price, cost_price")}
"""

ORDERS_WITH_CUSTOMER_AS_OF = f"""
    WITH history AS (
        SELECT id, full_name, email, updated_at AS valid_from,
               lead(updated_at, 1, 'infinity') OVER (PARTITION BY id ORDER BY updated_at) AS valid_until
        FROM {_exclude_late_records_sql(_CUSTOMER_RECORDS)}
    )
    SELECT o.id AS order_id, customer_id, created_at AS order_date, h.id IS NOT NULL AS version_found, full_name, email
    FROM {ORDERS} o
    LEFT JOIN history h ON h.id = customer_id AND valid_from <= created_at AND created_at < valid_until
"""
