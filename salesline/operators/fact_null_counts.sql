-- needs: fact_sales_clean
SELECT count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
       count(*) FILTER (WHERE order_date IS NULL) AS null_order_date,
       count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
       count(*) FILTER (WHERE unit_price IS NULL) AS null_unit_price,
       count(*) FILTER (WHERE discount_pct IS NULL) AS null_discount_pct,
       count(*) FILTER (WHERE net_revenue IS NULL) AS null_net_revenue
FROM fact_sales_clean
