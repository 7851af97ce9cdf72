-- needs: staging_outcomes, value_combinations
SELECT column_1, value_1, column_2, value_2, column_3, value_3, total_rows, rejected_rows, 100.0::DOUBLE * rejected_rows / total_rows AS reject_pct
FROM value_combinations AS w
WHERE rejected_rows * (SELECT count(*) FROM staging_outcomes) >= 2 * total_rows * (SELECT count(*) FROM staging_outcomes WHERE rejected)
  AND NOT EXISTS (
    SELECT 1 FROM value_combinations AS p
    WHERE (p.j > 0)::INT + (p.k > 0)::INT < (w.j > 0)::INT + (w.k > 0)::INT
      AND list_has_all([(w.i, w.value_1), (w.j, w.value_2), (w.k, w.value_3)],
        list_filter([(p.i, p.value_1), (p.j, p.value_2), (p.k, p.value_3)], lambda x: x[1] > 0))
      AND 2 * w.rejected_rows * p.total_rows < 3 * p.rejected_rows * w.total_rows
  )
