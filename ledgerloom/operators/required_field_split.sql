-- Order rows as incoming rows: skipped when nothing is mapped, rejected when new and missing required fields.
SELECT o.id AS row_id,
       CASE
           WHEN COALESCE(o.order_id, o.order_code, o.store_id, o.store_name, o.customer_id, o.customer_name,
                         o.currency_code, CAST(o.order_total AS VARCHAR), o.payment_status, o.payment_method_name,
                         o.transaction_reference, o.source, CAST(o.order_created_at AS VARCHAR)) IS NULL THEN 'skipped'
           WHEN EXISTS (SELECT 1 FROM shop_order x WHERE x.order_id = o.order_id AND x.store_id = o.store_id
                        AND x.id < o.id) THEN 'accepted'
           WHEN o.order_id IS NULL OR regexp_matches(o.order_id, '^[\s\p{Z}]*$') OR o.order_total IS NULL OR o.order_total = 0
               THEN 'rejected'
           ELSE 'accepted'
       END AS outcome
FROM shop_order o
