WITH rows AS (
  SELECT id, regexp_replace(coalesce(main_contact, ''), '[^0-9]', '', 'g') AS phone, created_at,
         regexp_replace(upper(coalesce(recent_disposition, '')), '^\s+|\s+$', '', 'g') AS status
  FROM sales_verification WHERE verification_type = 'SALES_VERIFICATION'
),
known AS (SELECT * FROM rows WHERE phone <> ''),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(created_at)), max(created_at), INTERVAL 1 MONTH)) AS DATE) AS month FROM known
),
standing AS (
  SELECT m.month, k.status, min(k.created_at) OVER (PARTITION BY m.month, k.phone) >= m.month AS is_new
  FROM months m JOIN known k ON k.created_at < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, k.phone ORDER BY k.created_at DESC, k.id DESC) = 1
)
SELECT month, CASE WHEN status = 'VERIFIED' THEN 'FULLY VERIFIED' ELSE status END AS status,
       count(*) AS phones, count(*) FILTER (is_new) AS new_phones
FROM standing GROUP BY ALL
