SELECT raw_answer,
       CASE WHEN raw_answer = 'blank' THEN NULL
            WHEN regexp_matches(raw_answer, '^\[''(.*)''\]$') THEN regexp_extract(raw_answer, '^\[''(.*)''\]$', 1)
            ELSE raw_answer END AS answer
FROM (SELECT DISTINCT answer AS raw_answer FROM survey_responses)
