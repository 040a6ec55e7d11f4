-- Products with no section relation (selection mode 'unassigned', kind 'section').
SELECT p.id AS product_id_int, p.product_id, p.store_id
FROM shop_product p
WHERE NOT EXISTS (SELECT 1 FROM product_section s WHERE s.product_id = p.id)
