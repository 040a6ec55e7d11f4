-- Orders stored more than once per (order_id, store_id), with line counts under the store rule.
WITH dup AS (
    SELECT order_id, store_id, COUNT(*) AS dup_count,
           string_agg(DISTINCT COALESCE(customer_name, 'Unknown'), ', ' ORDER BY COALESCE(customer_name, 'Unknown'))
               AS customer_names,
           MAX(order_total) AS order_total, MAX(payment_status) AS payment_status, MAX(store_name) AS store_name
    FROM shop_order GROUP BY order_id, store_id HAVING COUNT(*) > 1
),
counted AS (
    SELECT u.order_id, u.store_id, u.dup_count, u.customer_names, u.order_total, u.payment_status, u.store_name,
           (SELECT COUNT(*) FROM order_detail d WHERE d.order_linked_id = u.order_id
                AND (d.store_id = u.store_id OR d.store_id IS NULL OR u.store_id IS NULL)) AS detail_count
    FROM dup u
)
SELECT ROW_NUMBER() OVER (ORDER BY dup_count DESC, order_id, store_id) AS id, order_id, store_id,
       dup_count::BIGINT AS duplicate_count, detail_count::BIGINT AS detail_count,
       (detail_count * (dup_count - 1))::BIGINT AS extra_report_rows, customer_names, order_total,
       payment_status, store_name
FROM counted
