-- needs: dependency_counts
SELECT names[i] AS determinant_1, CASE WHEN j > i THEN names[j] END AS determinant_2, names[k] AS dependent_column,
  counted_rows::BIGINT AS counted_rows, exceptions::BIGINT AS exceptions
FROM dependency_counts AS d, (SELECT ['order_id', 'order_date', 'customer_id', 'customer_name', 'region', 'state', 'channel', 'product_category', 'product_name', 'quantity', 'unit_price', 'discount_pct', 'shipping_cost', 'payment_status', 'returned', 'salesperson'] AS names)
WHERE i = j OR NOT EXISTS (SELECT 1 FROM dependency_counts AS s WHERE s.i = s.j AND s.i IN (d.i, d.j) AND s.k = d.k)
