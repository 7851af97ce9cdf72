-- needs: staging_input
SELECT raw_rows, unique_raw_rows, raw_rows - unique_raw_rows AS exact_duplicate_rows
FROM (SELECT count(*) AS raw_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM staging_input)) AS unique_raw_rows
      FROM staging_input)
