-- Duplicate groups and surplus rows per key list, ignoring rows with a blank key part.
WITH g1 AS (SELECT COUNT(*) n FROM shop_order
            WHERE NOT regexp_matches(order_id, '^[\s\p{Z}]*$') AND NOT regexp_matches(store_id, '^[\s\p{Z}]*$') GROUP BY order_id, store_id),
     g2 AS (SELECT COUNT(*) n FROM shop_order WHERE NOT regexp_matches(order_id, '^[\s\p{Z}]*$') GROUP BY order_id),
     g3 AS (SELECT COUNT(*) n FROM order_detail
            WHERE NOT regexp_matches(order_linked_id, '^[\s\p{Z}]*$') AND NOT regexp_matches(order_detail_uuid, '^[\s\p{Z}]*$')
            GROUP BY order_linked_id, order_detail_uuid),
     g4 AS (SELECT COUNT(*) n FROM shop_product
            WHERE NOT regexp_matches(product_id, '^[\s\p{Z}]*$') AND NOT regexp_matches(store_id, '^[\s\p{Z}]*$') GROUP BY product_id, store_id)
SELECT 'shop_order' AS table_name, 'order_id,store_id' AS key_list, COALESCE(SUM(n), 0)::BIGINT AS rows_checked,
       COUNT(*) FILTER (WHERE n > 1)::BIGINT AS groups, COALESCE(SUM(n - 1) FILTER (WHERE n > 1), 0)::BIGINT AS surplus FROM g1
UNION ALL
SELECT 'shop_order', 'order_id', COALESCE(SUM(n), 0), COUNT(*) FILTER (WHERE n > 1),
       COALESCE(SUM(n - 1) FILTER (WHERE n > 1), 0) FROM g2
UNION ALL
SELECT 'order_detail', 'order_linked_id,order_detail_uuid', COALESCE(SUM(n), 0), COUNT(*) FILTER (WHERE n > 1),
       COALESCE(SUM(n - 1) FILTER (WHERE n > 1), 0) FROM g3
UNION ALL
SELECT 'shop_product', 'product_id,store_id', COALESCE(SUM(n), 0), COUNT(*) FILTER (WHERE n > 1),
       COALESCE(SUM(n - 1) FILTER (WHERE n > 1), 0) FROM g4
