-- needs: fact_sales_clean, agg_monthly_sales, agg_category_sales, agg_product_sales, agg_region_channel_sales
SELECT validation_name, fact_value, aggregate_value,
       CAST(round(aggregate_value - fact_value, 2) AS DECIMAL(30, 2)) AS difference,
       CASE WHEN abs(aggregate_value - fact_value) < 0.01 THEN 'PASS' ELSE 'FAIL' END AS validation_status
FROM (
  SELECT 1 AS o, 'monthly_net' AS validation_name, f.net AS fact_value,
         (SELECT CAST(round(sum(net_revenue), 2) AS DECIMAL(30, 2)) FROM agg_monthly_sales) AS aggregate_value FROM (SELECT CAST(round(sum(net_revenue), 2) AS DECIMAL(30, 2)) AS net, CAST(round(sum(recognized_net_revenue), 2) AS DECIMAL(30, 2)) AS rec FROM fact_sales_clean) AS f
  UNION ALL SELECT 2, 'category_net', f.net,
         (SELECT CAST(round(sum(net_revenue), 2) AS DECIMAL(30, 2)) FROM agg_category_sales) FROM (SELECT CAST(round(sum(net_revenue), 2) AS DECIMAL(30, 2)) AS net, CAST(round(sum(recognized_net_revenue), 2) AS DECIMAL(30, 2)) AS rec FROM fact_sales_clean) AS f
  UNION ALL SELECT 3, 'product_net', f.net,
         (SELECT CAST(round(sum(net_revenue), 2) AS DECIMAL(30, 2)) FROM agg_product_sales) FROM (SELECT CAST(round(sum(net_revenue), 2) AS DECIMAL(30, 2)) AS net, CAST(round(sum(recognized_net_revenue), 2) AS DECIMAL(30, 2)) AS rec FROM fact_sales_clean) AS f
  UNION ALL SELECT 4, 'region_channel_net', f.net,
         (SELECT CAST(round(sum(net_revenue), 2) AS DECIMAL(30, 2)) FROM agg_region_channel_sales) FROM (SELECT CAST(round(sum(net_revenue), 2) AS DECIMAL(30, 2)) AS net, CAST(round(sum(recognized_net_revenue), 2) AS DECIMAL(30, 2)) AS rec FROM fact_sales_clean) AS f
  UNION ALL SELECT 5, 'monthly_recognized', f.rec,
         (SELECT CAST(round(sum(recognized_net_revenue), 2) AS DECIMAL(30, 2)) FROM agg_monthly_sales) FROM (SELECT CAST(round(sum(net_revenue), 2) AS DECIMAL(30, 2)) AS net, CAST(round(sum(recognized_net_revenue), 2) AS DECIMAL(30, 2)) AS rec FROM fact_sales_clean) AS f
) AS checks
ORDER BY o
