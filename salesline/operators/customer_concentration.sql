-- needs: fact_sales_clean
SELECT customer_id, net_revenue, order_count,
       CASE WHEN total <> 0
            THEN round((100 * (net_revenue::DOUBLE / total::DOUBLE))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE
       END AS revenue_share_pct
FROM (
  SELECT customer_id,
         CAST(round(sum(net_revenue), 2) AS DECIMAL(30, 2)) AS net_revenue,
         count(DISTINCT order_id) AS order_count
  FROM fact_sales_clean GROUP BY customer_id
),
(SELECT CAST(round(sum(net_revenue), 2) AS DECIMAL(30, 2)) AS total FROM fact_sales_clean)
ORDER BY net_revenue DESC, customer_id NULLS FIRST
