-- Period codes split into parts and half-open date bounds.
SELECT id, period,
       CASE WHEN length(period) = 6 THEN substr(period, 1, 4) END AS period_year,
       CASE WHEN length(period) = 6 THEN substr(period, 5, 2) END AS period_month,
       CASE WHEN length(period) = 6 THEN substr(period, 5, 2) = '00' END AS is_yearly,
       CASE WHEN length(period) = 6 THEN CASE WHEN substr(period, 5, 2) = '00' THEN 'yearly' ELSE 'monthly' END END
           AS period_type,
       CASE WHEN length(period) = 6 THEN make_date(CAST(substr(period, 1, 4) AS INTEGER),
            CASE WHEN substr(period, 5, 2) = '00' THEN 1 ELSE CAST(substr(period, 5, 2) AS INTEGER) END, 1) END
           AS start_date,
       CASE WHEN length(period) = 6 THEN CAST(make_date(CAST(substr(period, 1, 4) AS INTEGER),
            CASE WHEN substr(period, 5, 2) = '00' THEN 1 ELSE CAST(substr(period, 5, 2) AS INTEGER) END, 1)
            + CASE WHEN substr(period, 5, 2) = '00' THEN INTERVAL 12 MONTH ELSE INTERVAL 1 MONTH END AS DATE) END
           AS end_date
FROM period_target
