-- needs: staging_parsed
SELECT raw_order_id AS order_id, raw_order_date AS order_date, raw_product_name AS product_name,
       raw_quantity AS quantity, raw_unit_price AS unit_price, raw_discount_pct AS discount_pct,
       CASE WHEN quantity IS NULL THEN 'invalid_quantity' ELSE 'invalid_date' END AS rejection_reason
FROM (SELECT DISTINCT * FROM staging_parsed)
WHERE quantity IS NULL OR order_date IS NULL
