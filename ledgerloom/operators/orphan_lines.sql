-- Lines whose order id finds no order under the store rule.
SELECT d.id, d.order_linked_id, d.store_id, d.product_id, d.total, d.created_at
FROM order_detail d
WHERE d.order_linked_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_order o WHERE o.order_id = d.order_linked_id
                  AND (o.store_id = d.store_id OR o.store_id IS NULL OR d.store_id IS NULL))
