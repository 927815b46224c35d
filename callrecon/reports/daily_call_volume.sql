WITH c AS (
  SELECT CAST(created_at AS DATE) AS day, id,
         regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS digits
  FROM calls_report_accumulated
)
SELECT day, count(DISTINCT id) AS calls, count(DISTINCT nullif(digits, '')) AS phones
FROM c GROUP BY day
