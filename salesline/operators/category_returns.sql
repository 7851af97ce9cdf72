-- needs: agg_category_returns
SELECT * FROM agg_category_returns
