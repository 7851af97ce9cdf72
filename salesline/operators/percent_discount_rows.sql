SELECT order_id, discount_pct FROM stg_sales_raw WHERE contains(discount_pct, '%')
