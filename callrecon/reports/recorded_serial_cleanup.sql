WITH raw AS (
  SELECT sn_mode AS raw_serial FROM historical_call_sheet
  UNION SELECT sn_mod FROM sales_verification
),
t AS (SELECT raw_serial, regexp_replace(coalesce(raw_serial, ''), '^\s+|\s+$', '', 'g') AS s FROM raw)
SELECT raw_serial,
       CASE WHEN strpos(s, '-') > 0 THEN regexp_replace(split_part(s, '-', 1), '^\s+|\s+$', '', 'g') ELSE s END AS sn_mode
FROM t
