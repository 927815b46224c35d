SELECT id, survey_id, question
FROM survey_questions
WHERE (id BETWEEN 59 AND 77 OR id = 92) AND survey_id IN (8, 9)
