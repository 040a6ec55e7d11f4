-- Clean names by literal repetition: strip quotes and spaces, then remove one trailing
-- " - " / " – " / " — " part per step while text remains before it, then strip and collapse.
WITH RECURSIVE steps(id, product_name, name) AS (
    SELECT id, product_name, regexp_replace(coalesce(product_name, ''), '^["'' ]+|["'' ]+$', '', 'g')
    FROM order_detail
    UNION ALL
    SELECT id, product_name, regexp_replace(name, '^(.+) [-–—] .*$', '\1', 's')
    FROM steps
    WHERE regexp_matches(name, '^(.+) [-–—] .*$', 's')
), final AS (
    SELECT id, product_name, arg_min(name, length(name)) AS name FROM steps GROUP BY id, product_name
)
SELECT id, product_name,
       regexp_replace(regexp_replace(name, '^["'' ]+|["'' ]+$', '', 'g'), ' {2,}', ' ', 'g') AS clean_name
FROM final
