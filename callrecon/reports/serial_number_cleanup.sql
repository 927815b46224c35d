WITH raw AS (SELECT DISTINCT sn_cc AS raw_sn_cc FROM historical_call_sheet),
u AS (SELECT raw_sn_cc, upper(regexp_replace(coalesce(raw_sn_cc, ''), '^\s+|\s+$', '', 'g')) AS v FROM raw),
k AS (
  SELECT raw_sn_cc,
         CASE WHEN v LIKE '%TEST%' OR v LIKE '%FULLY VERIFIED%' OR v LIKE '%DISTRITO%' OR v LIKE '%NANDI%'
                   OR v LIKE '%SABON%' OR v LIKE '%INCHWARA%' THEN '' ELSE v END AS v
  FROM u
),
s AS (
  SELECT raw_sn_cc,
         regexp_replace(regexp_replace(regexp_replace(v, '[,&/]|AND', ' ', 'g'), '\bSN\b[: ]*', '', 'g'), '[^A-Z0-9 ]', ' ', 'g') AS v
  FROM k
)
SELECT raw_sn_cc, trim(regexp_replace(v, ' +', ' ', 'g')) AS sn_cc FROM s
