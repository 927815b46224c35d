WITH stored AS (
  SELECT phone AS raw FROM contacts
  UNION ALL SELECT main_contact FROM sales_verification
  UNION ALL SELECT phone FROM calls_report_accumulated
  UNION ALL SELECT main_contact FROM registrations_surveys
),
phones AS (SELECT regexp_replace(coalesce(raw, ''), '[^0-9]', '', 'g') AS digits, count(*) AS rows FROM stored GROUP BY ALL),
locals AS (SELECT digits, rows, substr(digits, 2) AS national FROM phones WHERE regexp_full_match(digits, '0[1-9][0-9]{7,}'))
SELECT l.digits AS local_phone, CASE WHEN count(i.digits) = 1 THEN min(i.digits) END AS international_phone,
       count(i.digits) AS candidates, l.rows
FROM locals l LEFT JOIN phones i
  ON i.digits NOT LIKE '0%' AND ends_with(i.digits, l.national) AND length(i.digits) - length(l.national) BETWEEN 1 AND 3
GROUP BY l.digits, l.rows
