WITH t AS (
  SELECT regexp_replace(coalesce(sn_mod, ''), '^\s+|\s+$', '', 'g') AS s,
         regexp_replace(coalesce(main_contact, ''), '[^0-9]', '', 'g') AS phone
  FROM registrations_surveys
),
r AS (
  SELECT upper(CASE WHEN strpos(s, '-') > 0 THEN regexp_replace(split_part(s, '-', 1), '^\s+|\s+$', '', 'g') ELSE s END) AS serial,
         phone
  FROM t
)
SELECT serial, count(DISTINCT phone) AS phones, count(*) AS registrations
FROM r WHERE serial <> '' AND phone <> ''
GROUP BY serial HAVING count(DISTINCT phone) >= 2
