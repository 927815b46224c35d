SELECT raw_attempts,
       CASE WHEN regexp_matches(trim(raw_attempts), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             AND TRY_CAST(trim(raw_attempts) AS DOUBLE) = floor(TRY_CAST(trim(raw_attempts) AS DOUBLE))
            THEN CAST(TRY_CAST(trim(raw_attempts) AS DOUBLE) AS BIGINT) END AS attempts,
       CASE WHEN raw_attempts IS NULL OR raw_attempts IN ('<NA>', 'nan', 'None') THEN '0'
            ELSE raw_attempts END AS attempts_text
FROM (SELECT DISTINCT call_attempts AS raw_attempts FROM historical_call_sheet)
