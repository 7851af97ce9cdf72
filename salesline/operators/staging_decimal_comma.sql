-- The staging columns with decimal points in percent values. The second percent sign keeps rows apart that were so before.
SELECT order_id, order_date, customer_id, customer_name, region, state, channel, product_category, product_name, quantity, unit_price,
  CASE WHEN contains(discount_pct, '%') AND contains(discount_pct, ',') THEN replace(discount_pct, ',', '.') || '%' ELSE discount_pct END AS discount_pct,
  shipping_cost, payment_status, returned, salesperson
FROM stg_sales_raw
