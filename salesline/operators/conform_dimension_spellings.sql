-- needs: fact_sales_clean
SELECT column_name, spelling, main_spelling, fact_rows, net_revenue
FROM (
  SELECT *, first_value(spelling) OVER (PARTITION BY column_name, lower(spelling) ORDER BY fact_rows DESC, spelling) AS main_spelling
  FROM (
    SELECT column_name, spelling, count(*) AS fact_rows, CAST(sum(net_revenue) AS DECIMAL(30, 2)) AS net_revenue
    FROM (
      SELECT net_revenue,
        unnest(['region', 'channel', 'product_category', 'product_name']) AS column_name,
        unnest([region, channel, product_category, product_name]) AS spelling
      FROM fact_sales_clean
    )
    GROUP BY column_name, spelling
  )
)
WHERE spelling <> main_spelling
