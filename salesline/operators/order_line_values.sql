-- needs: fact_sales_clean
-- Each fact row with the value that its order has in a column, if it has exactly one.
SELECT *, row_number() OVER () AS line,
  CASE WHEN min(customer_id) OVER o = max(customer_id) OVER o THEN min(customer_id) OVER o END AS one_id,
  CASE WHEN min(customer_name) OVER o = max(customer_name) OVER o THEN min(customer_name) OVER o END AS one_name,
  CASE WHEN min(state) OVER o = max(state) OVER o THEN min(state) OVER o END AS one_state,
  CASE WHEN min(salesperson) OVER o = max(salesperson) OVER o THEN min(salesperson) OVER o END AS one_seller
FROM fact_sales_clean WINDOW o AS (PARTITION BY order_id)
