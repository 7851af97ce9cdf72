-- needs: agg_product_sales
SELECT * FROM agg_product_sales
