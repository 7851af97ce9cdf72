-- needs: agg_monthly_sales
SELECT * FROM agg_monthly_sales
