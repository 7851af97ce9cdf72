-- needs: staging_input
-- Each distinct row sixteen times, once for every column: the column's value and the list of all others.
SELECT *, list_extract(r, k) AS v, list_concat(list_slice(r, 1, k - 1), list_slice(r, k + 1, 16)) AS rest,
  list_extract(['order_id', 'order_date', 'customer_id', 'customer_name', 'region', 'state', 'channel', 'product_category', 'product_name', 'quantity', 'unit_price', 'discount_pct', 'shipping_cost', 'payment_status', 'returned', 'salesperson'], k) AS column_name
FROM (SELECT *, [order_id, order_date, customer_id, customer_name, region, state, channel, product_category, product_name, quantity, unit_price, discount_pct, shipping_cost, payment_status, returned, salesperson] AS r, unnest(range(1, 17)) AS k FROM (SELECT DISTINCT * FROM staging_input))
