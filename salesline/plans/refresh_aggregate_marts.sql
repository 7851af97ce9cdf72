-- needs: agg_monthly_sales, agg_category_sales, agg_product_sales, agg_region_channel_sales, agg_category_returns
SELECT 'agg_monthly_sales' AS table_name, count(*) AS row_count FROM agg_monthly_sales
UNION ALL SELECT 'agg_category_sales', count(*) FROM agg_category_sales
UNION ALL SELECT 'agg_product_sales', count(*) FROM agg_product_sales
UNION ALL SELECT 'agg_region_channel_sales', count(*) FROM agg_region_channel_sales
UNION ALL SELECT 'agg_category_returns', count(*) FROM agg_category_returns
