-- needs: staging_parsed, white_space
-- Whether each distinct raw row is rejected, with its seven descriptive values.
SELECT rejection_reason IS NOT NULL AS rejected, ['region', 'state', 'channel', 'product_category', 'payment_status', 'returned', 'salesperson'] AS names,
  list_transform([raw_region, raw_state, raw_channel, raw_product_category, raw_payment_status, raw_returned, raw_salesperson],
    lambda v: lower(coalesce(trim(v, chars), ''))) AS vals
FROM (SELECT DISTINCT * FROM staging_parsed), white_space
