-- needs: staging_parsed
SELECT order_id, customer_id, customer_name, region, channel, product_category, product_name, salesperson
FROM staging_parsed
