WITH v AS (
  SELECT main_contact FROM sales_verification WHERE verification_type = 'SALES_VERIFICATION'
),
c AS (
  SELECT DISTINCT id AS call_id, phone
  FROM calls_report_accumulated
  WHERE created_at > TIMESTAMP '2025-01-01 00:00:00'
)
SELECT call_id, phone, regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS digits
FROM c
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.main_contact = c.phone)
  AND regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') <> ''
  AND regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') IN
      (SELECT regexp_replace(coalesce(main_contact, ''), '[^0-9]', '', 'g') FROM v)
