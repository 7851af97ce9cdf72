-- needs: fact_sales_clean
SELECT cohort_month, months_since, cohort_customers, active_customers,
  100.0::DOUBLE * active_customers / cohort_customers AS retention_pct, net_revenue
FROM (
  SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since,
    count(DISTINCT customer_id) AS active_customers, CAST(sum(net_revenue) AS DECIMAL(30, 2)) AS net_revenue
  FROM (
    SELECT customer_id, net_revenue, CAST(date_trunc('month', order_date) AS DATE) AS month,
      CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
    FROM fact_sales_clean WHERE customer_id IS NOT NULL
  )
  GROUP BY ALL
)
JOIN (
  SELECT cohort_month, count(*) AS cohort_customers
  FROM (SELECT CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
        FROM fact_sales_clean WHERE customer_id IS NOT NULL GROUP BY customer_id)
  GROUP BY cohort_month
) USING (cohort_month)
