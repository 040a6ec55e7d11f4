-- Name keys: U+00A0 and U+0640 become spaces, Unicode white-space runs collapse, trimmed.
WITH names AS (
    SELECT 'order_detail' AS table_name, id AS row_id, 'product_name' AS column_name, product_name AS value
    FROM order_detail
    UNION ALL
    SELECT 'shop_product', id, 'product_name', product_name FROM shop_product
    UNION ALL
    SELECT 'shop_product', id, 'product_name_ar', product_name_ar FROM shop_product
)
SELECT table_name, row_id, column_name, value,
       trim(regexp_replace(replace(replace(value, chr(160), ' '), chr(1600), ' '),
                           '[\s\pZ\x{0B}\x{85}]+', ' ', 'g')) AS name_key
FROM names
