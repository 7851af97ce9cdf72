-- needs: agg_category_sales
SELECT product_category, net_revenue, order_count, average_ticket
FROM agg_category_sales ORDER BY net_revenue DESC, product_category
