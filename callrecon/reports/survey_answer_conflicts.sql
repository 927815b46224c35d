WITH l AS (
  SELECT r.id AS response_id, regexp_replace(c.phone, '^\+', '') AS phone, q.question, r.answer
  FROM survey_responses r
  JOIN survey_questions q ON r.survey_question_id = q.id
  JOIN contacts c ON r.contact_id = c.id
  WHERE (q.id BETWEEN 59 AND 77 OR q.id = 92) AND q.survey_id IN (8, 9)
    AND c.created_at > TIMESTAMP '2025-01-01 00:00:00' AND c.phone IS NOT NULL
)
SELECT phone, question, count(*) AS answers, count(DISTINCT answer) AS distinct_answers,
       max(response_id) AS latest_response_id
FROM l GROUP BY phone, question HAVING count(*) > 1
