-- needs: fact_sales_clean
SELECT payment_status, returned, count(*) AS total_rows
FROM fact_sales_clean GROUP BY payment_status, returned
ORDER BY payment_status NULLS FIRST, returned NULLS FIRST
