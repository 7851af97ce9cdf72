-- needs: masked_rows
SELECT a.order_id, a.order_date, a.customer_id, a.customer_name, a.region, a.state, a.channel, a.product_category, a.product_name, a.quantity, a.unit_price, a.discount_pct, a.shipping_cost, a.payment_status, a.returned, a.salesperson, a.column_name, b.v AS other_value
FROM masked_rows AS a JOIN masked_rows AS b ON a.k = b.k AND a.rest = b.rest AND (a.v < b.v OR (a.v IS NULL AND b.v IS NOT NULL))
