SELECT r.id AS response_id,
       CASE WHEN c.id IS NULL AND q.id IS NULL THEN 'both'
            WHEN c.id IS NULL THEN 'contact' ELSE 'question' END AS missing
FROM survey_responses r
LEFT JOIN contacts c ON r.contact_id = c.id
LEFT JOIN survey_questions q ON r.survey_question_id = q.id
WHERE c.id IS NULL OR q.id IS NULL
