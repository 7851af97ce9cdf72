-- needs: upload_rows
SELECT * FROM upload_rows
