-- needs: fact_sales_clean
SELECT order_id, quantity, unit_price, discount_pct, net_revenue FROM fact_sales_clean
