SELECT column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'STRING' ELSE upper(data_type) END AS data_type,
       is_nullable, CAST(ordinal_position AS BIGINT) AS ordinal_position
FROM information_schema.columns WHERE table_name = 'stg_sales_raw' ORDER BY ordinal_position
