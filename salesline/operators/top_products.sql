-- needs: agg_product_sales
SELECT product_category, product_name, net_revenue, order_count, quantity_sold
FROM agg_product_sales ORDER BY net_revenue DESC, product_name, product_category LIMIT 3
