SELECT id, name,
       CASE WHEN name IS NULL THEN NULL
            WHEN strpos(name, ' ') = 0 THEN name
            ELSE substr(name, 1, strpos(name, ' ') - 1) END AS first_name,
       CASE WHEN strpos(name, ' ') = 0 THEN NULL
            ELSE substr(name, strpos(name, ' ') + 1) END AS last_name
FROM calls_report_accumulated
