-- Stores, projects and accounts whose code equals 'ST01' or whose Arabic name contains it, ignoring case.
SELECT * FROM (
    SELECT 'store' AS dimension, id AS row_id, store_code AS code, store_name_ar AS name_ar FROM shop_store
    UNION ALL SELECT 'project', id, project_code, project_name_ar FROM shop_project
    UNION ALL SELECT 'account', id, account_code, name_ar FROM mkt_account
)
WHERE lower(code) = lower('ST01') OR contains(lower(name_ar), lower('ST01'))
