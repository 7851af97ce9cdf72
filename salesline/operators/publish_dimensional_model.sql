-- needs: fact_sales_clean
SELECT 'dim_customer' AS table_name, customer_id AS attribute_1, customer_name AS attribute_2, count(*) AS fact_rows FROM fact_sales_clean GROUP BY customer_id, customer_name
UNION ALL
SELECT 'dim_place' AS table_name, region AS attribute_1, state AS attribute_2, count(*) AS fact_rows FROM fact_sales_clean GROUP BY region, state
UNION ALL
SELECT 'dim_product' AS table_name, product_category AS attribute_1, product_name AS attribute_2, count(*) AS fact_rows FROM fact_sales_clean GROUP BY product_category, product_name
UNION ALL
SELECT 'dim_channel' AS table_name, channel AS attribute_1, NULL AS attribute_2, count(*) AS fact_rows FROM fact_sales_clean GROUP BY channel
UNION ALL
SELECT 'dim_salesperson' AS table_name, salesperson AS attribute_1, NULL AS attribute_2, count(*) AS fact_rows FROM fact_sales_clean GROUP BY salesperson
