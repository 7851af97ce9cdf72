-- needs: agg_category_returns
SELECT product_category, total_orders, returned_orders, return_rate_pct
FROM agg_category_returns ORDER BY return_rate_pct DESC NULLS LAST, product_category
