-- needs: fact_sales_clean, agg_category_returns
-- The inner query has one row per order: whether any of its lines in the category came back.
SELECT
  product_category,
  mart.total_orders AS aggregate_total_orders, n AS recalculated_total_orders,
  mart.returned_orders AS aggregate_returned_orders, back AS recalculated_returned_orders,
  mart.return_rate_pct AS aggregate_return_rate_pct, rate AS recalculated_return_rate_pct,
  if(mart.total_orders = n AND mart.returned_orders = back AND abs(mart.return_rate_pct - rate) < 0.01, 'PASS', 'FAIL') AS validation_status
FROM (
  SELECT product_category, n, back, round((100 * (back::DOUBLE / n::DOUBLE))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS rate
  FROM (
    SELECT product_category, count(order_id) AS n, count(CASE WHEN came_back THEN order_id END) AS back
    FROM (SELECT product_category, order_id, bool_or(returned) AS came_back FROM fact_sales_clean GROUP BY product_category, order_id)
    GROUP BY product_category
  )
)
JOIN agg_category_returns AS mart USING (product_category)
ORDER BY product_category
