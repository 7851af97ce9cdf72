-- needs: staging_parsed
-- The clean fact: distinct valid rows with exact per-row revenue.
SELECT
  order_id, order_date, customer_id, customer_name, region, state, channel, product_category,
  product_name, quantity, unit_price, discount_pct, shipping_cost, payment_status, returned,
  salesperson, net_revenue,
  (payment_status = 'paid' AND returned = FALSE) AS is_revenue_eligible,
  CAST(CASE WHEN payment_status = 'paid' AND returned = FALSE THEN net_revenue ELSE 0 END AS DECIMAL(20, 2))
    AS recognized_net_revenue
FROM (
  SELECT *,
    CAST(round(round(
      CAST(CAST(quantity AS DECIMAL(19, 0)) * unit_price AS DECIMAL(27, 9))
      * CAST(1 - discount_pct AS DECIMAL(10, 9)), 9), 2) AS DECIMAL(20, 2)) AS net_revenue
  FROM (SELECT DISTINCT * FROM staging_parsed WHERE rejection_reason IS NULL)
)
