-- needs: agg_monthly_sales
SELECT order_month, net_revenue, order_count FROM agg_monthly_sales ORDER BY order_month
