-- needs: staging_input, fact_sales_clean
SELECT raw_rows, unique_raw_rows, raw_rows - unique_raw_rows AS exact_duplicate_rows, clean_rows, revenue_eligible_rows
FROM (SELECT count(*) AS raw_rows FROM staging_input),
     (SELECT count(*) AS unique_raw_rows FROM (SELECT DISTINCT * FROM staging_input)),
     (SELECT count(*) AS clean_rows, count(*) FILTER (WHERE is_revenue_eligible) AS revenue_eligible_rows
      FROM fact_sales_clean)
