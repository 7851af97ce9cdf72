-- needs: upload_lines_classified
-- Loaded upload lines as staging rows: fields placed by header name and decoded.
SELECT upload_id, line_number,
  CASE WHEN starts_with(tokens[list_position(header, 'order_id')], '"') THEN replace(substr(tokens[list_position(header, 'order_id')], 2, length(tokens[list_position(header, 'order_id')]) - 2), '""', '"') WHEN tokens[list_position(header, 'order_id')] = '' THEN NULL ELSE tokens[list_position(header, 'order_id')] END AS order_id,
  CASE WHEN starts_with(tokens[list_position(header, 'order_date')], '"') THEN replace(substr(tokens[list_position(header, 'order_date')], 2, length(tokens[list_position(header, 'order_date')]) - 2), '""', '"') WHEN tokens[list_position(header, 'order_date')] = '' THEN NULL ELSE tokens[list_position(header, 'order_date')] END AS order_date,
  CASE WHEN starts_with(tokens[list_position(header, 'customer_id')], '"') THEN replace(substr(tokens[list_position(header, 'customer_id')], 2, length(tokens[list_position(header, 'customer_id')]) - 2), '""', '"') WHEN tokens[list_position(header, 'customer_id')] = '' THEN NULL ELSE tokens[list_position(header, 'customer_id')] END AS customer_id,
  CASE WHEN starts_with(tokens[list_position(header, 'customer_name')], '"') THEN replace(substr(tokens[list_position(header, 'customer_name')], 2, length(tokens[list_position(header, 'customer_name')]) - 2), '""', '"') WHEN tokens[list_position(header, 'customer_name')] = '' THEN NULL ELSE tokens[list_position(header, 'customer_name')] END AS customer_name,
  CASE WHEN starts_with(tokens[list_position(header, 'region')], '"') THEN replace(substr(tokens[list_position(header, 'region')], 2, length(tokens[list_position(header, 'region')]) - 2), '""', '"') WHEN tokens[list_position(header, 'region')] = '' THEN NULL ELSE tokens[list_position(header, 'region')] END AS region,
  CASE WHEN starts_with(tokens[list_position(header, 'state')], '"') THEN replace(substr(tokens[list_position(header, 'state')], 2, length(tokens[list_position(header, 'state')]) - 2), '""', '"') WHEN tokens[list_position(header, 'state')] = '' THEN NULL ELSE tokens[list_position(header, 'state')] END AS state,
  CASE WHEN starts_with(tokens[list_position(header, 'channel')], '"') THEN replace(substr(tokens[list_position(header, 'channel')], 2, length(tokens[list_position(header, 'channel')]) - 2), '""', '"') WHEN tokens[list_position(header, 'channel')] = '' THEN NULL ELSE tokens[list_position(header, 'channel')] END AS channel,
  CASE WHEN starts_with(tokens[list_position(header, 'product_category')], '"') THEN replace(substr(tokens[list_position(header, 'product_category')], 2, length(tokens[list_position(header, 'product_category')]) - 2), '""', '"') WHEN tokens[list_position(header, 'product_category')] = '' THEN NULL ELSE tokens[list_position(header, 'product_category')] END AS product_category,
  CASE WHEN starts_with(tokens[list_position(header, 'product_name')], '"') THEN replace(substr(tokens[list_position(header, 'product_name')], 2, length(tokens[list_position(header, 'product_name')]) - 2), '""', '"') WHEN tokens[list_position(header, 'product_name')] = '' THEN NULL ELSE tokens[list_position(header, 'product_name')] END AS product_name,
  CASE WHEN starts_with(tokens[list_position(header, 'quantity')], '"') THEN replace(substr(tokens[list_position(header, 'quantity')], 2, length(tokens[list_position(header, 'quantity')]) - 2), '""', '"') WHEN tokens[list_position(header, 'quantity')] = '' THEN NULL ELSE tokens[list_position(header, 'quantity')] END AS quantity,
  CASE WHEN starts_with(tokens[list_position(header, 'unit_price')], '"') THEN replace(substr(tokens[list_position(header, 'unit_price')], 2, length(tokens[list_position(header, 'unit_price')]) - 2), '""', '"') WHEN tokens[list_position(header, 'unit_price')] = '' THEN NULL ELSE tokens[list_position(header, 'unit_price')] END AS unit_price,
  CASE WHEN starts_with(tokens[list_position(header, 'discount_pct')], '"') THEN replace(substr(tokens[list_position(header, 'discount_pct')], 2, length(tokens[list_position(header, 'discount_pct')]) - 2), '""', '"') WHEN tokens[list_position(header, 'discount_pct')] = '' THEN NULL ELSE tokens[list_position(header, 'discount_pct')] END AS discount_pct,
  CASE WHEN starts_with(tokens[list_position(header, 'shipping_cost')], '"') THEN replace(substr(tokens[list_position(header, 'shipping_cost')], 2, length(tokens[list_position(header, 'shipping_cost')]) - 2), '""', '"') WHEN tokens[list_position(header, 'shipping_cost')] = '' THEN NULL ELSE tokens[list_position(header, 'shipping_cost')] END AS shipping_cost,
  CASE WHEN starts_with(tokens[list_position(header, 'payment_status')], '"') THEN replace(substr(tokens[list_position(header, 'payment_status')], 2, length(tokens[list_position(header, 'payment_status')]) - 2), '""', '"') WHEN tokens[list_position(header, 'payment_status')] = '' THEN NULL ELSE tokens[list_position(header, 'payment_status')] END AS payment_status,
  CASE WHEN starts_with(tokens[list_position(header, 'returned')], '"') THEN replace(substr(tokens[list_position(header, 'returned')], 2, length(tokens[list_position(header, 'returned')]) - 2), '""', '"') WHEN tokens[list_position(header, 'returned')] = '' THEN NULL ELSE tokens[list_position(header, 'returned')] END AS returned,
  CASE WHEN starts_with(tokens[list_position(header, 'salesperson')], '"') THEN replace(substr(tokens[list_position(header, 'salesperson')], 2, length(tokens[list_position(header, 'salesperson')]) - 2), '""', '"') WHEN tokens[list_position(header, 'salesperson')] = '' THEN NULL ELSE tokens[list_position(header, 'salesperson')] END AS salesperson
FROM upload_lines_classified
WHERE status = 'loaded'
