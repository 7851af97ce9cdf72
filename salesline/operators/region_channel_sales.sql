-- needs: agg_region_channel_sales
SELECT * FROM agg_region_channel_sales
