-- needs: order_line_values, usual_customer_names
SELECT order_id, column_name, filled_value, count(*) AS filled_rows
FROM (
  SELECT order_id, 'customer_id' AS column_name, one_id AS filled_value FROM order_line_values WHERE customer_id IS NULL
  UNION ALL SELECT order_id, 'state', one_state FROM order_line_values WHERE state IS NULL
  UNION ALL SELECT order_id, 'salesperson', one_seller FROM order_line_values WHERE salesperson IS NULL
  UNION ALL SELECT order_id, 'customer_name', coalesce(one_name, name)
    FROM order_line_values LEFT JOIN usual_customer_names ON id = coalesce(customer_id, one_id) AND place = 1 WHERE customer_name IS NULL
)
WHERE filled_value IS NOT NULL
GROUP BY order_id, column_name, filled_value
