-- needs: staging_input, white_space
SELECT column_name, ordinal_position,
       count(*) FILTER (WHERE value IS NULL) AS null_rows,
       count(*) FILTER (WHERE value IS NOT NULL AND trim(value, chars) = '') AS blank_rows
FROM (SELECT * FROM staging_input UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        order_id, order_date, customer_id, customer_name, region, state, channel, product_category, product_name, quantity, unit_price, discount_pct, shipping_cost, payment_status, returned, salesperson)))
JOIN (SELECT column_name AS c, ordinal_position FROM information_schema.columns
      WHERE table_name = 'stg_sales_raw') AS pos ON pos.c = column_name,
     white_space
GROUP BY column_name, ordinal_position
