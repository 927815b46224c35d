WITH p AS (
  SELECT 'c' AS s, regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS phone FROM contacts
  UNION ALL SELECT 'v', regexp_replace(coalesce(main_contact, ''), '[^0-9]', '', 'g') FROM sales_verification
  UNION ALL SELECT 'k', regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') FROM calls_report_accumulated
  UNION ALL SELECT 'r', regexp_replace(coalesce(main_contact, ''), '[^0-9]', '', 'g') FROM registrations_surveys
),
f AS (
  SELECT phone, bool_or(s = 'c') AS in_contacts, bool_or(s = 'v') AS in_verifications,
         bool_or(s = 'k') AS in_calls, bool_or(s = 'r') AS in_registrations
  FROM p WHERE phone <> '' GROUP BY phone
)
SELECT in_contacts, in_verifications, in_calls, in_registrations, count(*) AS phones
FROM f GROUP BY ALL
