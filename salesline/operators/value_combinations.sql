-- needs: staging_outcomes
-- Rows and rejects of every combination of one to three values; places count columns, 0 for none.
SELECT i, j, k, names[i] AS column_1, vals[i] AS value_1, names[j] AS column_2, vals[j] AS value_2, names[k] AS column_3, vals[k] AS value_3,
  count(*) AS total_rows, count(*) FILTER (rejected) AS rejected_rows
FROM staging_outcomes, range(1, 8) AS a(i), range(0, 8) AS b(j), range(0, 8) AS c(k)
WHERE (j = 0 AND k = 0) OR (j > i AND (k = 0 OR k > j))
GROUP BY ALL
HAVING count(*) >= 50
