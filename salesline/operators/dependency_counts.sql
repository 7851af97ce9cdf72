-- needs: fact_sales_clean
-- For every column or pair (i, j) and every other column k: rows in groups of equal i and j, and those without the group's most common k.
SELECT i, j, k, sum(n) AS counted_rows, sum(n - most) AS exceptions
FROM (
  SELECT i, j, k, sum(n) AS n, max(n) AS most
  FROM (
    SELECT i, j, k, v[i] AS a, v[j] AS b, v[k] AS c, count(*) AS n
    FROM (SELECT [order_id::VARCHAR, order_date::VARCHAR, customer_id::VARCHAR, customer_name::VARCHAR, region::VARCHAR, state::VARCHAR, channel::VARCHAR, product_category::VARCHAR, product_name::VARCHAR, quantity::VARCHAR, unit_price::VARCHAR, discount_pct::VARCHAR, shipping_cost::VARCHAR, payment_status::VARCHAR, returned::VARCHAR, salesperson::VARCHAR] AS v FROM fact_sales_clean), range(1, 17) AS x(i), range(1, 17) AS y(j), range(1, 17) AS z(k)
    WHERE i <= j AND k <> i AND k <> j AND v[i] IS NOT NULL AND v[j] IS NOT NULL AND v[k] IS NOT NULL
    GROUP BY ALL
  )
  GROUP BY i, j, k, a, b
)
WHERE n > 1
GROUP BY i, j, k
HAVING sum(n - most) * 100 <= sum(n)
