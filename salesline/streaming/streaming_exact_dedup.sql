-- needs: upload_staging_rows
SELECT DISTINCT * FROM upload_staging_rows
