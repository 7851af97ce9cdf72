-- needs: fact_sales_clean
SELECT
  count(*) AS total_rows,
  count(*) FILTER (WHERE is_revenue_eligible) AS revenue_eligible_rows,
  min(order_date) AS min_order_date,
  max(order_date) AS max_order_date,
  count(DISTINCT strftime(order_date, '%Y-%m')) AS total_months,
  CAST(round(sum(net_revenue), 2) AS DECIMAL(30, 2)) AS total_net_revenue,
  CAST(round(sum(recognized_net_revenue), 2) AS DECIMAL(30, 2)) AS total_recognized_net_revenue
FROM fact_sales_clean
