-- Paid orders with a non-blank trimmed id that no line links to (trimmed); store of the lowest-id row.
WITH paid AS (
    SELECT id, regexp_replace(order_id, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') AS order_id, store_id
    FROM shop_order
    WHERE payment_status = 'paid'
)
SELECT p.order_id, (array_agg(p.store_id ORDER BY p.id))[1] AS store_id
FROM paid p
WHERE p.order_id <> ''
  AND NOT EXISTS (
      SELECT 1 FROM order_detail d
      WHERE regexp_replace(d.order_linked_id, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') = p.order_id)
GROUP BY p.order_id
