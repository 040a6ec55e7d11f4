-- The 20 runs with the latest run time; ties by run id descending, then source.
WITH runs AS (
    SELECT source, run_id, max(fetched_at) AS run_time, count(*) AS page_rows
    FROM landed_page
    GROUP BY source, run_id
)
SELECT CAST(row_number() OVER (ORDER BY run_time DESC NULLS LAST, run_id DESC, source) AS INTEGER) AS rank,
       source, run_id, run_time, page_rows
FROM runs
ORDER BY rank
LIMIT 20
