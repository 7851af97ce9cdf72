-- needs: upload_rows, verify_upload_completeness
-- The staging table with the rows of all uploads but the truncated ones.
SELECT order_id, order_date, customer_id, customer_name, region, state, channel, product_category, product_name, quantity, unit_price, discount_pct, shipping_cost, payment_status, returned, salesperson FROM stg_sales_raw
UNION ALL
SELECT order_id, order_date, customer_id, customer_name, region, state, channel, product_category, product_name, quantity, unit_price, discount_pct, shipping_cost, payment_status, returned, salesperson FROM upload_rows
WHERE upload_id NOT IN (SELECT upload_id FROM verify_upload_completeness WHERE upload_status = 'truncated')
