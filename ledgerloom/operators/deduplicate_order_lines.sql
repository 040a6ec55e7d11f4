-- The oldest line per (order, name, SKU, store), NULL equal NULL; lines without an order id are kept.
SELECT id, order_linked_id, product_name, product_sku, store_id, total
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_linked_id, product_name, product_sku, store_id ORDER BY id) AS rn
    FROM order_detail
)
WHERE order_linked_id IS NULL OR rn = 1
