-- needs: staging_input, white_space
-- Every staging row with its raw text (raw_<column>), its parsed columns and
-- the first validity rule it fails (NULL when it passes all of them).
SELECT
  *,
  CASE
    WHEN order_id IS NULL THEN 'missing_order_id'
    WHEN quantity IS NULL OR quantity <= 0 THEN 'invalid_quantity'
    WHEN order_date IS NULL THEN 'invalid_date'
    WHEN product_category IS NULL THEN 'missing_category'
    WHEN product_name IS NULL THEN 'missing_product'
    WHEN region IS NULL THEN 'missing_region'
    WHEN channel IS NULL THEN 'missing_channel'
    WHEN unit_price IS NULL OR unit_price < 0 THEN 'invalid_unit_price'
    WHEN discount_pct IS NULL OR discount_pct NOT BETWEEN 0 AND 1 THEN 'invalid_discount'
    WHEN shipping_cost IS NULL OR shipping_cost < 0 THEN 'invalid_shipping_cost'
    WHEN payment_status IS NULL OR payment_status NOT IN ('paid', 'pending', 'cancelled') THEN 'invalid_payment_status'
    WHEN returned IS NULL THEN 'invalid_returned'
  END AS rejection_reason
FROM (
  SELECT
    raw_order_id, raw_order_date, raw_customer_id, raw_customer_name, raw_region, raw_state,
    raw_channel, raw_product_category, raw_product_name, raw_quantity, raw_unit_price,
    raw_discount_pct, raw_shipping_cost, raw_payment_status, raw_returned, raw_salesperson,
    nullif(t_order_id, '') AS order_id,
    CASE WHEN regexp_full_match(t_order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
          AND NOT starts_with(t_order_date, '0000')
         THEN try_cast(t_order_date AS DATE) END AS order_date,
    nullif(t_customer_id, '') AS customer_id,
    nullif(t_customer_name, '') AS customer_name,
    nullif(t_region, '') AS region,
    upper(nullif(t_state, '')) AS state,
    nullif(t_channel, '') AS channel,
    nullif(t_product_category, '') AS product_category,
    nullif(t_product_name, '') AS product_name,
    CASE WHEN regexp_full_match(t_quantity, '[+-]?[0-9]+') THEN try_cast(t_quantity AS BIGINT) END AS quantity,
    CASE WHEN regexp_full_match(up_text, '-?[0-9]+([.][0-9]+)?') THEN try_cast(up_text AS DECIMAL(18, 9)) END AS unit_price,
    CASE
      WHEN contains(t_discount_pct, '%') THEN
        CASE WHEN regexp_full_match(pct_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN try_cast(try_cast(pct_text AS DECIMAL(28, 9)) * 0.01::DECIMAL(3, 2) AS DECIMAL(18, 9)) END
      ELSE
        CASE WHEN regexp_full_match(frac_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN try_cast(frac_text AS DECIMAL(18, 9)) END
    END AS discount_pct,
    CASE WHEN regexp_full_match(ship_text, '-?[0-9]+([.][0-9]+)?') THEN try_cast(ship_text AS DECIMAL(18, 9)) END AS shipping_cost,
    lower(nullif(t_payment_status, '')) AS payment_status,
    CASE upper(t_returned) WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END AS returned,
    nullif(t_salesperson, '') AS salesperson
  FROM (
    SELECT
      *,
      CASE WHEN contains(t_unit_price, ',')
           THEN replace(replace(regexp_replace(t_unit_price, '[^0-9,.-]', '', 'g'), '.', ''), ',', '.')
           ELSE regexp_replace(t_unit_price, '[^0-9.-]', '', 'g') END AS up_text,
      CASE WHEN contains(t_shipping_cost, ',')
           THEN replace(replace(regexp_replace(t_shipping_cost, '[^0-9,.-]', '', 'g'), '.', ''), ',', '.')
           ELSE regexp_replace(t_shipping_cost, '[^0-9.-]', '', 'g') END AS ship_text,
      regexp_replace(t_discount_pct, '[^0-9.-]', '', 'g') AS pct_text,
      replace(t_discount_pct, ',', '.') AS frac_text
    FROM (
      SELECT
        s.order_id AS raw_order_id, s.order_date AS raw_order_date, s.customer_id AS raw_customer_id,
        s.customer_name AS raw_customer_name, s.region AS raw_region, s.state AS raw_state,
        s.channel AS raw_channel, s.product_category AS raw_product_category,
        s.product_name AS raw_product_name, s.quantity AS raw_quantity, s.unit_price AS raw_unit_price,
        s.discount_pct AS raw_discount_pct, s.shipping_cost AS raw_shipping_cost,
        s.payment_status AS raw_payment_status, s.returned AS raw_returned, s.salesperson AS raw_salesperson,
        trim(s.order_id, w.chars) AS t_order_id,
        trim(s.order_date, w.chars) AS t_order_date,
        trim(s.customer_id, w.chars) AS t_customer_id,
        trim(s.customer_name, w.chars) AS t_customer_name,
        trim(s.region, w.chars) AS t_region,
        trim(s.state, w.chars) AS t_state,
        trim(s.channel, w.chars) AS t_channel,
        trim(s.product_category, w.chars) AS t_product_category,
        trim(s.product_name, w.chars) AS t_product_name,
        trim(s.quantity, w.chars) AS t_quantity,
        trim(s.unit_price, w.chars) AS t_unit_price,
        trim(s.discount_pct, w.chars) AS t_discount_pct,
        trim(s.shipping_cost, w.chars) AS t_shipping_cost,
        trim(s.payment_status, w.chars) AS t_payment_status,
        trim(s.returned, w.chars) AS t_returned,
        trim(s.salesperson, w.chars) AS t_salesperson
      FROM staging_input AS s, white_space AS w
    )
  )
)
