-- needs: fact_sales_clean
SELECT count(*) FILTER (WHERE quantity <= 0) AS invalid_quantity,
       count(*) FILTER (WHERE unit_price < 0) AS invalid_unit_price,
       count(*) FILTER (WHERE discount_pct NOT BETWEEN 0 AND 1) AS invalid_discount,
       count(*) FILTER (WHERE shipping_cost < 0) AS invalid_shipping_cost
FROM fact_sales_clean
