-- Derived links recomputed: relation projects, account relation store and channel, product sections.
SELECT 'section_relation' AS kind, r.id AS row_id, s.project_id, NULL::VARCHAR AS store_id,
       NULL::VARCHAR AS channel_type, r.section_id, s.project_id IS DISTINCT FROM r.project_id AS changed
FROM product_section r LEFT JOIN shop_section s ON s.id = r.section_id
UNION ALL
SELECT 'account_relation', a.id, NULL::BIGINT, p.store_id, m.channel_type, NULL::BIGINT, NULL::BOOLEAN
FROM product_account a LEFT JOIN shop_product p ON p.id = a.product_id LEFT JOIN mkt_account m ON m.id = a.account_id
UNION ALL
SELECT 'product', p.id, NULL::BIGINT, p.store_id, NULL::VARCHAR,
       COALESCE(f.section_id, p.section_id), COALESCE(f.section_id, p.section_id) IS DISTINCT FROM p.section_id
FROM shop_product p
LEFT JOIN (SELECT product_id, arg_min(section_id, id) AS section_id FROM product_section
           WHERE section_id IS NOT NULL GROUP BY product_id) f ON f.product_id = p.id
