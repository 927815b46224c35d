WITH t AS (SELECT regexp_replace(coalesce(sn_mode, ''), '^\s+|\s+$', '', 'g') AS s FROM historical_call_sheet)
SELECT CAST(max(length(CASE WHEN strpos(s, '-') > 0
                            THEN regexp_replace(split_part(s, '-', 1), '^\s+|\s+$', '', 'g') ELSE s END)) AS INTEGER) AS max_length
FROM t
