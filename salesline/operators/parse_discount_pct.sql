-- needs: staging_parsed
SELECT raw_discount_pct AS discount_pct_raw, discount_pct FROM staging_parsed
