-- needs: staging_input
SELECT DISTINCT * FROM staging_input
