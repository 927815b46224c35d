WITH raw AS (
  SELECT call_status AS raw_status FROM historical_call_sheet
  UNION SELECT recent_disposition FROM sales_verification
),
n AS (SELECT raw_status, regexp_replace(upper(coalesce(raw_status, '')), '^\s+|\s+$', '', 'g') AS s FROM raw)
SELECT raw_status, CASE WHEN s = 'VERIFIED' THEN 'FULLY VERIFIED' ELSE s END AS call_status FROM n
