-- needs: agg_region_channel_sales
SELECT region, channel, net_revenue, order_count
FROM agg_region_channel_sales ORDER BY region, net_revenue DESC, channel
