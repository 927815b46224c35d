WITH t AS (
  SELECT regexp_replace(coalesce(sn_mode, ''), '^\s+|\s+$', '', 'g') AS s,
         upper(regexp_replace(coalesce(sn_cc, ''), '^\s+|\s+$', '', 'g')) AS v
  FROM historical_call_sheet
),
k AS (
  SELECT CASE WHEN strpos(s, '-') > 0 THEN regexp_replace(split_part(s, '-', 1), '^\s+|\s+$', '', 'g') ELSE s END AS sn_mode,
         CASE WHEN v LIKE '%TEST%' OR v LIKE '%FULLY VERIFIED%' OR v LIKE '%DISTRITO%' OR v LIKE '%NANDI%'
                   OR v LIKE '%SABON%' OR v LIKE '%INCHWARA%' THEN '' ELSE v END AS v
  FROM t
),
c AS (
  SELECT sn_mode,
         trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(v, '[,&/]|AND', ' ', 'g'),
              '\bSN\b[: ]*', '', 'g'), '[^A-Z0-9 ]', ' ', 'g'), ' +', ' ', 'g')) AS sn_cc
  FROM k
)
SELECT sn_mode, sn_cc, sn_mode = sn_cc AS sn_match,
       coalesce(regexp_full_match(sn_cc, '[A-Z0-9]+')
                AND length(sn_cc) BETWEEN 5 AND max(length(sn_mode)) OVER (), false) AS valid_sn_cc
FROM c
