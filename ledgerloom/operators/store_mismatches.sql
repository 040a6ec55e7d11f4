-- Section relations whose project's store differs from the product's store.
SELECT r.id AS relation_id, r.product_id AS product_id_int, COALESCE(s.project_id, r.project_id) AS project_id,
       st.store_code AS project_store_code, p.store_id AS product_store_id
FROM product_section r
LEFT JOIN shop_section s ON s.id = r.section_id
JOIN shop_project pj ON pj.id = COALESCE(s.project_id, r.project_id)
LEFT JOIN shop_store st ON st.id = pj.store_id
LEFT JOIN shop_product p ON p.id = r.product_id
WHERE pj.store_id IS NOT NULL
  AND (p.store_id IS NULL OR st.store_code IS DISTINCT FROM p.store_id)
