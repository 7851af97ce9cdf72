-- needs: staging_parsed
SELECT raw_order_id AS order_id, raw_order_date AS order_date, raw_customer_id AS customer_id,
       raw_customer_name AS customer_name, raw_region AS region, raw_state AS state,
       raw_channel AS channel, raw_product_category AS product_category,
       raw_product_name AS product_name, raw_quantity AS quantity, raw_unit_price AS unit_price,
       raw_discount_pct AS discount_pct, raw_shipping_cost AS shipping_cost,
       raw_payment_status AS payment_status, raw_returned AS returned, raw_salesperson AS salesperson,
       rejection_reason
FROM (SELECT DISTINCT * FROM staging_parsed WHERE rejection_reason IS NOT NULL)
