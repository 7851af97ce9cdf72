-- One row of raw and fact metrics for the scorecard.
-- needs: staging_input, fact_sales_clean
SELECT *
FROM (SELECT count(*) AS raw_rows FROM staging_input),
     (SELECT count(*) AS unique_raw_rows FROM (SELECT DISTINCT * FROM staging_input)),
     (SELECT count(*) AS clean_rows,
             count(*) FILTER (WHERE is_revenue_eligible) AS eligible_rows,
             count(*) FILTER (WHERE order_id IS NULL) AS null_ids,
             count(*) FILTER (WHERE order_date IS NULL) AS null_dates,
             count(*) FILTER (WHERE quantity IS NULL OR quantity <= 0) AS bad_q,
             count(*) FILTER (WHERE unit_price IS NULL OR unit_price < 0) AS bad_p,
             count(*) FILTER (WHERE discount_pct IS NULL OR discount_pct NOT BETWEEN 0 AND 1) AS bad_d,
             count(*) FILTER (WHERE shipping_cost IS NULL OR shipping_cost < 0) AS bad_s
      FROM fact_sales_clean)
