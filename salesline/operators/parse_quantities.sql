-- needs: staging_parsed
SELECT raw_quantity AS quantity_raw, quantity FROM staging_parsed
