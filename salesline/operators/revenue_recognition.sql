-- needs: fact_sales_clean
SELECT order_id, payment_status, returned, net_revenue, is_revenue_eligible, recognized_net_revenue
FROM fact_sales_clean
