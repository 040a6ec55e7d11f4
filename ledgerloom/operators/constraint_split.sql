-- First broken constraint per order and line row.
SELECT 'shop_order' AS table_name, o.id AS row_id,
       r.reason IS NULL AS ok, r.reason
FROM shop_order o,
LATERAL (SELECT CASE
    WHEN o.order_id IS NULL OR regexp_matches(o.order_id, '^[\s\p{Z}]*$') THEN 'required_order_id'
    WHEN EXISTS (SELECT 1 FROM shop_order x WHERE x.order_id = o.order_id AND x.store_id = o.store_id AND x.id < o.id)
        THEN 'duplicate_key'
    END AS reason) r
UNION ALL
SELECT 'order_detail', d.id, r.reason IS NULL, r.reason
FROM order_detail d,
LATERAL (SELECT CASE
    WHEN d.order_detail_uuid IS NOT NULL AND NOT regexp_matches(d.order_detail_uuid, '^[\s\p{Z}]*$')
         AND EXISTS (SELECT 1 FROM order_detail x WHERE x.order_linked_id = d.order_linked_id
                     AND x.order_detail_uuid = d.order_detail_uuid AND x.id < d.id)
        THEN 'duplicate_uuid'
    END AS reason) r
