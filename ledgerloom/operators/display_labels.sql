-- Display labels; blank codes show N/A and blank names Unnamed.
SELECT 'store' AS entity, id AS row_id,
       '[' || CASE WHEN regexp_matches(COALESCE(store_code, ''), '^[\s\p{Z}]*$') THEN 'N/A' ELSE store_code END || '] ' ||
       CASE WHEN regexp_matches(COALESCE(store_name_ar, ''), '^[\s\p{Z}]*$') THEN 'Unnamed' ELSE store_name_ar END AS label
FROM shop_store
UNION ALL
SELECT 'section', id,
       '[' || CASE WHEN regexp_matches(COALESCE(section_code, ''), '^[\s\p{Z}]*$') THEN 'N/A' ELSE section_code END || '] ' ||
       CASE WHEN regexp_matches(COALESCE(section_name_ar, ''), '^[\s\p{Z}]*$') THEN 'Unnamed' ELSE section_name_ar END
FROM shop_section
UNION ALL
SELECT 'account', id,
       '[' || CASE WHEN regexp_matches(COALESCE(account_code, ''), '^[\s\p{Z}]*$') THEN 'N/A' ELSE account_code END || '] ' ||
       CASE WHEN regexp_matches(COALESCE(name_ar, ''), '^[\s\p{Z}]*$') THEN 'Unnamed' ELSE name_ar END
FROM mkt_account
UNION ALL
SELECT 'project', p.id,
       '[' || CASE WHEN regexp_matches(COALESCE(s.store_code, ''), '^[\s\p{Z}]*$') THEN 'N/A' ELSE s.store_code END || '] [' ||
       CASE WHEN regexp_matches(COALESCE(p.project_code, ''), '^[\s\p{Z}]*$') THEN 'N/A' ELSE p.project_code END || '] ' ||
       CASE WHEN regexp_matches(COALESCE(p.project_name_ar, ''), '^[\s\p{Z}]*$') THEN 'Unnamed' ELSE p.project_name_ar END
FROM shop_project p LEFT JOIN shop_store s ON s.id = p.store_id
UNION ALL
SELECT 'product', id,
       '[' || CASE WHEN regexp_matches(COALESCE(store_id, ''), '^[\s\p{Z}]*$') THEN 'N/A' ELSE store_id END || '] [' ||
       CASE WHEN regexp_matches(COALESCE(product_id, ''), '^[\s\p{Z}]*$') THEN 'N/A' ELSE product_id END || '] ' ||
       COALESCE(CASE WHEN regexp_matches(COALESCE(product_name_ar, ''), '^[\s\p{Z}]*$')
                     THEN CASE WHEN regexp_matches(COALESCE(product_name, ''), '^[\s\p{Z}]*$') THEN NULL ELSE product_name END
                     ELSE product_name_ar END, 'Unnamed')
FROM shop_product
