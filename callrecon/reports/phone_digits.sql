WITH stored AS (
  SELECT 'contacts' AS source_table, id AS row_id, phone AS raw_phone FROM contacts
  UNION ALL SELECT 'sales_verification', id, main_contact FROM sales_verification
  UNION ALL SELECT 'calls_report_accumulated', id, phone FROM calls_report_accumulated
  UNION ALL SELECT 'registrations_surveys', id, main_contact FROM registrations_surveys
)
SELECT source_table, row_id, raw_phone,
       regexp_replace(coalesce(raw_phone, ''), '[^0-9]', '', 'g') AS digits
FROM stored
