WITH stored AS (
  SELECT 'contacts' AS source_table, phone AS raw_phone FROM contacts
  UNION ALL SELECT 'sales_verification', main_contact FROM sales_verification
  UNION ALL SELECT 'calls_report_accumulated', phone FROM calls_report_accumulated
  UNION ALL SELECT 'registrations_surveys', main_contact FROM registrations_surveys
)
SELECT source_table,
       CASE WHEN raw_phone IS NULL THEN 'null'
            WHEN raw_phone = '' THEN 'empty'
            WHEN NOT regexp_matches(raw_phone, '[0-9]') THEN 'no_digits'
            WHEN regexp_full_match(raw_phone, '\+[0-9]+') THEN 'plus_digits'
            WHEN regexp_full_match(raw_phone, '[1-9][0-9]*') THEN 'digits'
            WHEN regexp_full_match(raw_phone, '0[0-9]*') THEN 'local'
            ELSE 'other' END AS shape,
       count(*) AS rows
FROM stored GROUP BY ALL
