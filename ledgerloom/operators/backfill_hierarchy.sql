-- Unambiguous fills of missing hierarchy links, in order: sections, relations, products.
WITH legacy AS (
    SELECT legacy_section_id, MIN(id) AS project_id FROM shop_project
    WHERE legacy_section_id IS NOT NULL GROUP BY legacy_section_id HAVING COUNT(*) = 1
),
rel_new AS (
    SELECT r.id, r.product_id, COALESCE(r.section_id, CASE WHEN r.project_id IS NOT NULL THEN pj.legacy_section_id END)
               AS section_id,
           CASE WHEN r.section_id IS NULL AND r.project_id IS NOT NULL THEN pj.legacy_section_id END AS filled
    FROM product_section r LEFT JOIN shop_project pj ON pj.id = r.project_id
)
SELECT 'section' AS entity, s.id AS row_id, 'project_id' AS column_name, l.project_id AS new_value
FROM shop_section s JOIN legacy l ON l.legacy_section_id = s.id WHERE s.project_id IS NULL
UNION ALL
SELECT 'relation', id, 'section_id', filled FROM rel_new WHERE filled IS NOT NULL
UNION ALL
SELECT 'product', p.id, 'section_id', f.section_id
FROM shop_product p
JOIN (SELECT product_id, arg_min(section_id, id) AS section_id FROM rel_new
      WHERE section_id IS NOT NULL GROUP BY product_id) f ON f.product_id = p.id
WHERE p.section_id IS NULL
