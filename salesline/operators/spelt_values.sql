-- needs: staging_input, white_space
-- Rows of every trimmed, lower-cased value, with its digits and the places where they stand.
SELECT column_name, value, count(*) AS n, regexp_replace(value, '[^0-9]', '', 'g') AS digits, regexp_replace(value, '[^0-9]', 'x', 'g') AS mask
FROM (
  SELECT unnest(['region', 'channel', 'product_category', 'product_name', 'payment_status', 'salesperson']) AS column_name,
    lower(trim(unnest([region, channel, product_category, product_name, payment_status, salesperson]), chars)) AS value
  FROM staging_input, white_space
)
WHERE value <> ''
GROUP BY column_name, value
