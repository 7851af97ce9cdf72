-- needs: staging_parsed
SELECT * FROM (
  WITH priced AS (
    SELECT *, CAST(round(round(
        CAST(CAST(quantity AS DECIMAL(19, 0)) * unit_price AS DECIMAL(27, 9)) * CAST(1 - discount_pct AS DECIMAL(10, 9)), 9), 2)
        AS DECIMAL(20, 2)) AS net_revenue
    FROM (SELECT DISTINCT * FROM staging_parsed WHERE rejection_reason IS NULL)
  ),
  medians AS (
    SELECT product_category, product_name, quantile_disc(unit_price, 0.5) AS median_unit_price FROM priced GROUP BY ALL
  )
  SELECT order_id, order_date, product_category, product_name, quantity, raw_unit_price AS unit_price_raw, unit_price,
    median_unit_price, net_revenue
  FROM priced JOIN medians USING (product_category, product_name)
  WHERE unit_price > 10 * median_unit_price OR 10 * unit_price < median_unit_price
)
