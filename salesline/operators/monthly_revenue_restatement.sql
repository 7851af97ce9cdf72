-- needs: staging_parsed, upload_rows
-- bind: staging_input=upload_staging_rows
SELECT * FROM (
  WITH valid AS (
    SELECT DISTINCT * FROM staging_parsed WHERE rejection_reason IS NULL
  ),
  first_load AS (
    SELECT u.* EXCLUDE (upload_id, line_number), CAST(date_trunc('month', min(uploaded_at)) AS DATE) AS load_month
    FROM upload_rows u JOIN uploads USING (upload_id) GROUP BY ALL
  ),
  added AS (
    SELECT CAST(date_trunc('month', v.order_date) AS DATE) AS order_month, load_month, count(*) AS added_rows,
      CAST(sum(CAST(round(round(
        CAST(CAST(v.quantity AS DECIMAL(19, 0)) * v.unit_price AS DECIMAL(27, 9)) * CAST(1 - v.discount_pct AS DECIMAL(10, 9)), 9), 2)
        AS DECIMAL(20, 2))) AS DECIMAL(30, 2)) AS added_net_revenue
    FROM valid v JOIN first_load f
      ON row(v.raw_order_id, v.raw_order_date, v.raw_customer_id, v.raw_customer_name, v.raw_region, v.raw_state, v.raw_channel,
             v.raw_product_category, v.raw_product_name, v.raw_quantity, v.raw_unit_price, v.raw_discount_pct, v.raw_shipping_cost,
             v.raw_payment_status, v.raw_returned, v.raw_salesperson)
      IS NOT DISTINCT FROM
         row(f.order_id, f.order_date, f.customer_id, f.customer_name, f.region, f.state, f.channel,
             f.product_category, f.product_name, f.quantity, f.unit_price, f.discount_pct, f.shipping_cost,
             f.payment_status, f.returned, f.salesperson)
    GROUP BY ALL
  )
  SELECT *, CAST(sum(added_net_revenue) OVER (PARTITION BY order_month ORDER BY load_month) AS DECIMAL(30, 2)) AS cumulative_net_revenue
  FROM added
)
