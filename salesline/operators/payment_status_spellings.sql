SELECT payment_status, count(*) AS total_rows
FROM stg_sales_raw GROUP BY payment_status ORDER BY total_rows DESC, payment_status NULLS FIRST
