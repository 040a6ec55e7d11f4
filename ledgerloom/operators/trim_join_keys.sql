-- Rows whose order id, order code (orders) or order link (lines) change when trimmed.
SELECT 'shop_order' AS table_name,
       count(*) FILTER (WHERE order_id IS DISTINCT FROM
                              regexp_replace(order_id, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')
                           OR order_code IS DISTINCT FROM
                              regexp_replace(order_code, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g'))
           AS rows_changed,
       count(*) AS rows_total
FROM shop_order
UNION ALL
SELECT 'order_detail',
       count(*) FILTER (WHERE order_linked_id IS DISTINCT FROM
                              regexp_replace(order_linked_id, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')),
       count(*)
FROM order_detail
