WITH r AS (
  SELECT id AS registration_id, regexp_replace(coalesce(main_contact, ''), '[^0-9]', '', 'g') AS phone, created_at AS registered_at
  FROM registrations_surveys
),
v AS (
  SELECT survey_id, count(*) AS verifications, min(created_at) AS first_verification_at,
         first(recent_disposition ORDER BY updated_at DESC NULLS LAST, id DESC) AS raw_status
  FROM sales_verification WHERE verification_type = 'SALES_VERIFICATION' GROUP BY survey_id
),
c AS (
  SELECT DISTINCT ON (id) id, regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS phone, created_at FROM calls_report_accumulated
),
since AS (
  SELECT r.registration_id, count(DISTINCT c.id) AS calls, max(c.created_at) AS last_call_at
  FROM r JOIN c ON c.phone = r.phone AND r.phone <> '' AND c.created_at >= r.registered_at GROUP BY r.registration_id
),
s AS (SELECT *, regexp_replace(upper(coalesce(raw_status, '')), '^\s+|\s+$', '', 'g') AS status FROM v)
SELECT r.*, coalesce(verifications, 0) AS verifications, first_verification_at,
       CASE WHEN verifications IS NULL THEN NULL WHEN status = 'VERIFIED' THEN 'FULLY VERIFIED' ELSE status END AS latest_status,
       coalesce(calls, 0) AS calls, last_call_at
FROM r LEFT JOIN s ON s.survey_id = r.registration_id LEFT JOIN since USING (registration_id)
