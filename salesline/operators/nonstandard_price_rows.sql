SELECT order_id, unit_price FROM stg_sales_raw WHERE regexp_matches(unit_price, '[^0-9.-]')
