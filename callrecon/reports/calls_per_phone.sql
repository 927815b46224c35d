SELECT regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS phone,
       count(DISTINCT id) AS calls,
       min(created_at) AS first_created_at,
       max(updated_at) AS last_updated_at
FROM calls_report_accumulated
GROUP BY 1
