-- needs: agg_monthly_sales
-- bind: staging_input=upload_staging_rows
SELECT * FROM agg_monthly_sales
