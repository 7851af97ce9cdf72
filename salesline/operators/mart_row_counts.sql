-- needs: agg_monthly_sales, agg_category_sales, agg_product_sales, agg_region_channel_sales, agg_category_returns
SELECT * FROM (
  SELECT 'agg_category_returns' AS table_name, count(*) AS row_count, 'one row per category' AS expected_description FROM agg_category_returns
  UNION ALL SELECT 'agg_category_sales', count(*), 'one row per category' FROM agg_category_sales
  UNION ALL SELECT 'agg_monthly_sales', count(*), 'one row per month' FROM agg_monthly_sales
  UNION ALL SELECT 'agg_product_sales', count(*), 'one row per category and product' FROM agg_product_sales
  UNION ALL SELECT 'agg_region_channel_sales', count(*), 'one row per region and channel' FROM agg_region_channel_sales
) ORDER BY table_name
