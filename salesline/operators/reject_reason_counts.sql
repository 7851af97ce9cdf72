-- needs: staging_parsed
SELECT rejection_reason, count(*) AS rejected_rows
FROM (SELECT DISTINCT * FROM staging_parsed WHERE rejection_reason IS NOT NULL)
GROUP BY rejection_reason ORDER BY rejected_rows DESC, rejection_reason
