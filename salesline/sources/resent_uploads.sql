WITH contents AS (
  SELECT upload_id, count(*) AS line_count, list(struct_pack(n := line_number, l := line) ORDER BY line_number, line) AS content
  FROM csv_upload_lines GROUP BY upload_id
),
ranked AS (
  SELECT upload_id, line_count, file_name,
    first_value(upload_id) OVER w AS original_upload_id, first_value(file_name) OVER w AS original_name
  FROM contents JOIN uploads USING (upload_id)
  WINDOW w AS (PARTITION BY content ORDER BY uploaded_at, upload_id)
)
SELECT upload_id, original_upload_id, line_count, file_name = original_name AS same_file_name
FROM ranked WHERE upload_id <> original_upload_id
