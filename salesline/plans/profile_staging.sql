-- needs: staging_input, staging_parsed
SELECT raw_rows, unique_raw_rows, raw_rows - unique_raw_rows AS exact_duplicate_rows,
       uncastable_quantity_rows, nonstandard_price_rows, percent_discount_rows
FROM (SELECT count(*) AS raw_rows FROM staging_input),
     (SELECT count(*) AS unique_raw_rows FROM (SELECT DISTINCT * FROM staging_input)),
     (SELECT count(*) FILTER (WHERE quantity IS NULL) AS uncastable_quantity_rows,
             count(*) FILTER (WHERE regexp_matches(raw_unit_price, '[^0-9.-]')) AS nonstandard_price_rows,
             count(*) FILTER (WHERE contains(raw_discount_pct, '%')) AS percent_discount_rows
      FROM staging_parsed)
