WITH rows AS (
  SELECT id, regexp_replace(coalesce(main_contact, ''), '[^0-9]', '', 'g') AS phone, cx_agent, call_attempts, created_at
  FROM sales_verification WHERE verification_type = 'SALES_VERIFICATION'
),
calls AS (
  SELECT DISTINCT ON (id) id, regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS phone, created_at FROM calls_report_accumulated
),
owned AS (
  SELECT c.id, c.created_at, r.id AS verification_id
  FROM calls c JOIN rows r ON c.phone = r.phone AND r.created_at <= c.created_at
  WHERE c.phone <> ''
  QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY r.created_at DESC, r.id DESC) = 1
)
SELECT r.id AS verification_id, r.phone, r.cx_agent, r.call_attempts AS recorded_attempts, count(o.id) AS logged_calls,
       count(o.id) - r.call_attempts AS difference, min(o.created_at) AS first_call_at, max(o.created_at) AS last_call_at
FROM rows r LEFT JOIN owned o ON o.verification_id = r.id
GROUP BY r.id, r.phone, r.cx_agent, r.call_attempts
