-- needs: staging_parsed
SELECT raw_order_date AS order_date_raw, order_date FROM staging_parsed
