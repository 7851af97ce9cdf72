-- needs: staging_parsed
SELECT raw_order_id AS order_id, raw_quantity AS quantity FROM staging_parsed WHERE quantity IS NULL
