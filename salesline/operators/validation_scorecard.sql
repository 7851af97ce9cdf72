-- needs: scorecard_metrics
SELECT validation_name, actual_value, expected_value,
       CASE WHEN actual_value = expected_value THEN 'PASS' ELSE 'FAIL' END AS validation_status
FROM (
  SELECT 1 AS o, 'raw_rows' AS validation_name, CAST(raw_rows AS VARCHAR) AS actual_value, '5000' AS expected_value FROM scorecard_metrics
  UNION ALL SELECT 2, 'exact_duplicate_rows', CAST(raw_rows - unique_raw_rows AS VARCHAR), '1' FROM scorecard_metrics
  UNION ALL SELECT 3, 'clean_rows', CAST(clean_rows AS VARCHAR), '4998' FROM scorecard_metrics
  UNION ALL SELECT 4, 'revenue_eligible_rows', CAST(eligible_rows AS VARCHAR), '4895' FROM scorecard_metrics
  UNION ALL SELECT 5, 'required_nulls', CAST(null_ids + null_dates AS VARCHAR), '0' FROM scorecard_metrics
  UNION ALL SELECT 6, 'invalid_numbers', CAST(bad_q + bad_p + bad_d + bad_s AS VARCHAR), '0' FROM scorecard_metrics
) AS checks
ORDER BY o
