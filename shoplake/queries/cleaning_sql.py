"""DuckDB reference SQL for the ``cleaning`` queries."""

from shoplake.queries.common_sql import (
    ERP_LINES,
    ERP_ORDERS,
    ITEMS_COUNT,
    NAMED_CUSTOMERS,
    NOW,
    ORDERS,
    PRODUCTS,
    STATUS,
    first_row_per_key,
    flag,
    moment,
    number,
    strip,
    text,
    whole,
)

SILVER_ORDERS_LOAD = f"""
    SELECT id AS order_id, reference_id, {STATUS} AS order_status, created_at AS order_date,
           customer_id, customer_name, customer_email, customer_mobile, payment_method, shipping_method,
           {text("address", "country")} AS shipping_country, {text("address", "city")} AS shipping_city,
           {text("address", "address")} AS shipping_address_line,
           {text("address", "postal_code")} AS shipping_postal_code,
           amount AS subtotal_amount, discount_amount, tax_amount, shipping_cost, total_amount,
           currency, coupon_code, notes, {ITEMS_COUNT} AS items_count, created_at, updated_at, {NOW} AS processed_at
    FROM (SELECT *, try_cast(shipping_address AS JSON) AS address FROM {ORDERS})
"""

SILVER_CUSTOMERS_LOAD = f"""
    SELECT id AS customer_id, full_name, first_name, last_name, email, mobile, mobile_code, country, city,
           upper({strip("gender")}) AS gender, birthday,
           CASE WHEN age >= 65 THEN '65+' WHEN age >= 55 THEN '55-64' WHEN age >= 45 THEN '45-54'
                WHEN age >= 35 THEN '35-44' WHEN age >= 25 THEN '25-34' WHEN age >= 18 THEN '18-24'
                WHEN age < 18 THEN 'Under 18' ELSE 'Unknown' END AS age_group,
           status AS customer_status, avatar AS avatar_url, created_at AS registration_date,
           updated_at AS last_updated, {NOW} AS processed_at
    FROM (SELECT *, (DATE '2025-01-01' - birthday) / 365 AS age FROM {NAMED_CUSTOMERS})
"""

SILVER_PRODUCTS_LOAD = f"""
    SELECT id AS product_id, name AS product_name, description AS product_description,
           price AS regular_price, sale_price, cost_price,
           if(price > 0, (price - cost_price)::DOUBLE / price * 100, 0) AS profit_margin,
           if(price > 0, (price - sale_price)::DOUBLE / price * 100, 0) AS discount_percentage,
           sku, quantity AS quantity_available, unlimited_quantity AS is_unlimited, type AS product_type,
           {STATUS} AS product_status, coalesce({STATUS} IN ('ACTIVE', 'AVAILABLE', 'IN_STOCK'), false) AS is_active,
           weight, weight_unit, with_tax, is_taxable, require_shipping AS requires_shipping,
           metadata_title AS meta_title, metadata_description AS meta_description,
           created_at, updated_at, {NOW} AS processed_at
    FROM {PRODUCTS}
"""

SILVER_ERP_ORDERS_LOAD = f"""
    SELECT id AS order_id, {text("header", "order_name")} AS order_name,
           {moment("header", "date_order")}::DATE AS order_date,
           {text("header", "order_state")} AS order_state, {text("header", "company")} AS company,
           {whole("header", "customer_id")} AS customer_id, {text("header", "customer_name")} AS customer_name,
           {number("header", "order_amount_untaxed", "DECIMAL(15,2)")} AS amount_untaxed,
           {number("header", "order_amount_tax", "DECIMAL(15,2)")} AS amount_tax,
           {number("header", "order_amount_total", "DECIMAL(15,2)")} AS amount_total,
           {text("header", "shop_order_payment_name")} AS payment_method,
           {text("header", "shop_order_payment_slug")} AS payment_slug, {flag("header", "is_cod")} AS is_cod,
           {text("header", "shop_order_ship_to_city")} AS shipping_city,
           {text("header", "shop_order_ship_to")} AS shipping_address,
           {text("header", "shop_order_shipment_id")} AS shipment_id,
           {text("header", "shop_order_shipping_number")} AS shipping_number,
           {text("header", "shop_order_tracking_number")} AS tracking_number,
           {text("header", "shop_order_tracking_link")} AS tracking_link,
           {text("header", "shop_order_id")} AS shop_order_id,
           {text("header", "shop_order_status_name")} AS shop_order_status,
           {text("header", "shop_order_ref_id")} AS shop_ref_id,
           {whole("header", "shop_store_instance_id")} AS shop_store_instance_id, 'ERP' AS source_system
    FROM {ERP_ORDERS}
"""

SILVER_ERP_LINES_LOAD = f"""
    WITH keyed AS (
        SELECT *, {whole("record", "order_line_id")} AS id, {whole("record", "order_id")} AS order_id FROM {ERP_LINES}
    )
    SELECT id AS order_line_id, order_id, {text("record", "name")} AS product_description,
           {text("record", "product_name")} AS product_name, {text("record", "product_barcode")} AS product_barcode,
           {number("record", "price_unit", "DECIMAL(15,2)")} AS price_unit,
           {number("record", "price_without_tax", "DECIMAL(15,2)")} AS price_without_tax,
           {number("record", "price_with_tax", "DECIMAL(15,2)")} AS price_with_tax,
           {number("record", "qty", "DECIMAL(15,4)")} AS quantity,
           {text("record", "shop_order_line_id")} AS shop_line_id, 'ERP' AS source_system
    FROM {first_row_per_key("keyed", "fetched_at, response_no, pos")}
    WHERE order_id IN (SELECT id FROM {ERP_ORDERS})
"""

UNIFY_ORDER_SOURCES = f"""
    SELECT 'SHOP' AS source_system, id AS order_id, reference_id AS order_reference, created_at::DATE AS order_date,
           {STATUS} AS order_status, customer_name, total_amount, currency
    FROM {ORDERS}
    UNION ALL
    SELECT 'ERP', id, {text("header", "order_name")}, {moment("header", "date_order")}::DATE,
           upper({strip(text("header", "order_state"))}), {text("header", "customer_name")},
           {number("header", "order_amount_total")}, NULL
    FROM {ERP_ORDERS}
"""
