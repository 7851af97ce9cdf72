-- needs: white_space
-- Every upload line with its status (header, empty, loaded, malformed), the
-- quarantine reason, its field tokens and its upload's header names.
SELECT line_id, upload_id, line_number, line, header, tokens,
  CASE
    WHEN line_number = 1 THEN 'header'
    WHEN text = '' THEN 'empty'
    WHEN NOT in_manifest OR NOT shape_ok OR len(tokens) <> 16 OR NOT header_ok THEN 'malformed'
    ELSE 'loaded'
  END AS status,
  CASE
    WHEN line_number = 1 OR text = '' THEN NULL
    WHEN NOT in_manifest THEN 'orphan_upload'
    WHEN NOT shape_ok THEN 'bad_quoting'
    WHEN len(tokens) <> 16 THEN 'field_count'
    WHEN NOT header_ok THEN 'bad_header'
  END AS reason
FROM (
  SELECT *,
    CASE WHEN shape_ok THEN regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^",]*)', 1) END AS tokens,
    coalesce(len(header) = 16 AND len(list_intersect(header, [
      'order_id', 'order_date', 'customer_id', 'customer_name', 'region', 'state', 'channel',
      'product_category', 'product_name', 'quantity', 'unit_price', 'discount_pct', 'shipping_cost',
      'payment_status', 'returned', 'salesperson'])) = 16, FALSE) AS header_ok
  FROM (
    SELECT l.*, h.header, (m.upload_id IS NOT NULL) AS in_manifest,
      regexp_full_match(l.text, '("(?:[^"]|"")*"|[^",]*)(,("(?:[^"]|"")*"|[^",]*))*') AS shape_ok
    FROM (
      SELECT line_id, upload_id, line_number, line,
        CASE WHEN line_number = 1 AND starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END AS text
      FROM (SELECT *, CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t0
            FROM csv_upload_lines)
    ) AS l
    LEFT JOIN (
      SELECT upload_id, list_transform(string_split(
               CASE WHEN starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END, ','),
               lambda x: trim(x, w.chars)) AS header
      FROM white_space AS w, (SELECT upload_id, CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t0
            FROM csv_upload_lines WHERE line_number = 1)
    ) AS h USING (upload_id)
    LEFT JOIN (SELECT DISTINCT upload_id FROM uploads) AS m USING (upload_id)
  )
)
