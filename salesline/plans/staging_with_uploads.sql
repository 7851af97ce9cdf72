-- needs: staging_with_upload_rows
SELECT * FROM staging_with_upload_rows
