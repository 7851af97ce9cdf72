-- needs: upload_rows
-- The staging table with every loaded upload row appended, sixteen columns.
SELECT order_id, order_date, customer_id, customer_name, region, state, channel,
       product_category, product_name, quantity, unit_price, discount_pct, shipping_cost,
       payment_status, returned, salesperson
FROM stg_sales_raw
UNION ALL
SELECT order_id, order_date, customer_id, customer_name, region, state, channel,
       product_category, product_name, quantity, unit_price, discount_pct, shipping_cost,
       payment_status, returned, salesperson
FROM upload_rows
