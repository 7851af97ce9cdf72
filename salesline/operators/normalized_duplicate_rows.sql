-- needs: fact_sales_clean
SELECT order_id, product_name, order_date, fact_copies FROM (SELECT *, count(*) AS fact_copies
FROM fact_sales_clean GROUP BY ALL HAVING count(*) >= 2)
