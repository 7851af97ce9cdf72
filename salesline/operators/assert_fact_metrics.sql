-- needs: fact_sales_clean
SELECT clean_rows, revenue_eligible_rows, total_months,
       (clean_rows = 4998 AND revenue_eligible_rows = 4895 AND total_months = 6) AS passed
FROM (SELECT count(*) AS clean_rows,
             count(*) FILTER (WHERE is_revenue_eligible) AS revenue_eligible_rows,
             count(DISTINCT strftime(order_date, '%Y-%m')) AS total_months
      FROM fact_sales_clean)
