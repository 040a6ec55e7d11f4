-- Each target's object code and Arabic name by type, flagging unknown objects.
SELECT t.id, t.target_type, t.target_id,
       CASE t.target_type WHEN 'section' THEN s.section_code WHEN 'project' THEN p.project_code
                          WHEN 'account' THEN a.account_code END AS object_code,
       CASE t.target_type WHEN 'section' THEN s.section_name_ar WHEN 'project' THEN p.project_name_ar
                          WHEN 'account' THEN a.name_ar END AS object_name,
       CASE t.target_type WHEN 'section' THEN s.id IS NOT NULL WHEN 'project' THEN p.id IS NOT NULL
                          WHEN 'account' THEN a.id IS NOT NULL ELSE FALSE END AS found
FROM period_target t
LEFT JOIN shop_section s ON t.target_type = 'section' AND s.id = t.target_id
LEFT JOIN shop_project p ON t.target_type = 'project' AND p.id = t.target_id
LEFT JOIN mkt_account a ON t.target_type = 'account' AND a.id = t.target_id
