WITH raw AS (
  SELECT call_max_date AS raw_date FROM historical_call_sheet
  UNION SELECT start_date FROM historical_call_sheet
),
t AS (SELECT raw_date, trim(raw_date) AS s FROM raw),
p AS (
  SELECT raw_date,
         CASE
           WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?')
             THEN CASE WHEN length(s) = 10 OR try_cast(regexp_extract(s, '^.{10}[ T](\d{2}:\d{2}(:\d{2})?)', 1) AS TIME) IS NOT NULL
                       THEN try_cast(substr(s, 1, 10) AS DATE) END
           WHEN regexp_full_match(s, '\d{1,2}/\d{1,2}/\d{4}( (([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?|(0?[1-9]|1[0-2]):[0-5]\d(:[0-5]\d)? [AP]M))?')
             THEN try_cast(concat(substr(split_part(s, '/', 3), 1, 4), '-', lpad(split_part(s, '/', 1), 2, '0'), '-',
                                  lpad(split_part(s, '/', 2), 2, '0')) AS DATE)
         END AS date
  FROM t
)
SELECT raw_date, date FROM p
