-- The oldest order row per exact (order_id, store_id); rows with a blank key part are all kept.
SELECT id, order_id, store_id, payment_status, order_total, order_created_at
FROM shop_order o
WHERE o.order_id IS NULL OR regexp_matches(o.order_id, '^[\s\p{Z}]*$') OR o.store_id IS NULL OR regexp_matches(o.store_id, '^[\s\p{Z}]*$')
   OR o.id = (SELECT MIN(x.id) FROM shop_order x WHERE x.order_id = o.order_id AND x.store_id = o.store_id)
