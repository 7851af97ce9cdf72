-- needs: staging_input
SELECT *, count(*) AS copies FROM staging_input GROUP BY ALL HAVING count(*) >= 2
