-- needs: agg_category_sales
SELECT * FROM agg_category_sales
