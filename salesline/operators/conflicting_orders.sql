-- needs: fact_sales_clean
SELECT order_id, column_name, count(DISTINCT value) AS distinct_values, any_value(fact_rows) AS fact_rows
FROM (
  SELECT order_id, count(*) OVER (PARTITION BY order_id) AS fact_rows,
    unnest(['order_date', 'customer_id', 'customer_name', 'region', 'state', 'channel', 'payment_status', 'salesperson']) AS column_name,
    unnest([CAST(order_date AS VARCHAR), customer_id, customer_name, region, state, channel, payment_status, salesperson]) AS value
  FROM fact_sales_clean
)
GROUP BY order_id, column_name
HAVING count(DISTINCT value) >= 2
