-- needs: staging_parsed
SELECT order_id, state, payment_status FROM staging_parsed
