-- needs: fact_sales_clean
SELECT * FROM (
  WITH basket AS (SELECT DISTINCT order_id, product_category AS category, product_name AS product FROM fact_sales_clean),
  sizes AS (SELECT category, product, count(*) AS orders FROM basket GROUP BY ALL),
  pairs AS (
    SELECT a.category AS category_a, a.product AS product_a, b.category AS category_b, b.product AS product_b, count(*) AS orders_together
    FROM basket a JOIN basket b
      ON a.order_id = b.order_id AND (a.category < b.category OR (a.category = b.category AND a.product < b.product))
    GROUP BY ALL
  )
  SELECT category_a, product_a, category_b, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
    orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM basket) / (a.orders::DOUBLE * b.orders) AS lift
  FROM pairs
  JOIN sizes a ON a.category = category_a AND a.product = product_a
  JOIN sizes b ON b.category = category_b AND b.product = product_b
)
