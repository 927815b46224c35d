SELECT id, question,
       regexp_replace(replace(lower(question), ' ', '_'), '[^\pL\pN\pM_\s]', '', 'g') AS column_name
FROM survey_questions
