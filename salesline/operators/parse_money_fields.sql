-- needs: staging_parsed
SELECT raw_unit_price AS unit_price_raw, unit_price, raw_shipping_cost AS shipping_cost_raw, shipping_cost
FROM staging_parsed
