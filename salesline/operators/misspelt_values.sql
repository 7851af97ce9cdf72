-- needs: spelt_values
SELECT column_name, value, total_rows, suggested_value, suggested_rows
FROM (
  SELECT a.column_name, a.value, a.n AS total_rows, b.value AS suggested_value, b.n AS suggested_rows,
    row_number() OVER (PARTITION BY a.column_name, a.value ORDER BY b.n DESC, b.value) AS place
  FROM spelt_values AS a JOIN spelt_values AS b ON a.column_name = b.column_name AND b.n >= 5 * a.n
    AND abs(length(a.value) - length(b.value)) <= 1 AND a.digits = b.digits
    AND (length(a.value) <> length(b.value) OR a.mask = b.mask)
  WHERE damerau_levenshtein(a.value, b.value) = 1
)
WHERE place = 1
