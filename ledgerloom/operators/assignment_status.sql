-- Relation flags and status per catalog product.
SELECT p.id AS product_id_int,
       EXISTS (SELECT 1 FROM product_section s WHERE s.product_id = p.id) AS has_project,
       EXISTS (SELECT 1 FROM product_account a WHERE a.product_id = p.id) AS has_marketing,
       CASE WHEN EXISTS (SELECT 1 FROM product_section s WHERE s.product_id = p.id)
                 AND EXISTS (SELECT 1 FROM product_account a WHERE a.product_id = p.id) THEN 'complete'
            WHEN EXISTS (SELECT 1 FROM product_section s WHERE s.product_id = p.id)
                 OR EXISTS (SELECT 1 FROM product_account a WHERE a.product_id = p.id) THEN 'partial'
            ELSE 'none' END AS status
FROM shop_product p
