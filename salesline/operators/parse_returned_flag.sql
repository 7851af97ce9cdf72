-- needs: staging_parsed
SELECT raw_returned AS returned_raw, returned FROM staging_parsed
