-- The ten non-blank stores with the most lines.
SELECT ROW_NUMBER() OVER (ORDER BY line_count DESC, store_id)::INTEGER AS rank, store_id, line_count
FROM (SELECT store_id, COUNT(*) AS line_count FROM order_detail
      WHERE store_id IS NOT NULL AND NOT regexp_matches(store_id, '^[\s\p{Z}]*$') GROUP BY store_id)
ORDER BY rank LIMIT 10
