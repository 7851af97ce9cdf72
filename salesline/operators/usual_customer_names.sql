-- needs: order_line_values
-- The names of each customer, the most common one first.
SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, name) AS place
FROM (SELECT coalesce(customer_id, one_id) AS id, coalesce(customer_name, one_name) AS name FROM order_line_values)
WHERE id IS NOT NULL AND name IS NOT NULL GROUP BY id, name
