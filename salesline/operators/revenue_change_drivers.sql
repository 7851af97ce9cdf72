-- needs: fact_sales_clean
-- Value at last year's price is formed in whole billionths, then rounded to cents.
SELECT * FROM (
  WITH sold AS (
    SELECT product_category, product_name, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
      sum(net_revenue) AS r, sum(quantity)::HUGEINT AS u
    FROM fact_sales_clean GROUP BY ALL
  ),
  paired AS (
    SELECT product_category, order_month, n.r, o.r AS r0,
      CAST((2 * ((2 * CAST(o.r * 100 AS HUGEINT) * n.u * 10000000 + o.u) // (2 * o.u)) + 10000000) // 20000000 AS DECIMAL(30, 0))
        * 0.01::DECIMAL(3, 2) AS v
    FROM sold n FULL JOIN (
      SELECT product_category, product_name, CAST(order_month + INTERVAL 1 YEAR AS DATE) AS order_month, r, u FROM sold
    ) o USING (product_category, product_name, order_month)
  )
  SELECT product_category, order_month,
    CAST(sum(r) AS DECIMAL(30, 2)) AS net_revenue,
    CAST(sum(r0) AS DECIMAL(30, 2)) AS previous_net_revenue,
    CAST(coalesce(sum(v - r0), 0) AS DECIMAL(30, 2)) AS volume_effect,
    CAST(coalesce(sum(r - v), 0) AS DECIMAL(30, 2)) AS price_effect,
    CAST(coalesce(sum(r) FILTER (r0 IS NULL), 0) AS DECIMAL(30, 2)) AS new_products,
    CAST(coalesce(-sum(r0) FILTER (r IS NULL), 0) AS DECIMAL(30, 2)) AS lost_products
  FROM paired
  GROUP BY product_category, order_month
  HAVING count(r) > 0 AND count(r0) > 0
)
