-- needs: staging_input
SELECT column_name, value, count(*) AS total_rows
FROM (SELECT * FROM staging_input UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        order_id, order_date, customer_id, customer_name, region, state, channel, product_category, product_name, quantity, unit_price, discount_pct, shipping_cost, payment_status, returned, salesperson)))
GROUP BY column_name, value
