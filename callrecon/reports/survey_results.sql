WITH latest AS (
  SELECT DISTINCT ON (contact_id, survey_question_id) contact_id, survey_question_id AS question_id, answer
  FROM survey_responses ORDER BY contact_id, survey_question_id, id DESC
),
choices AS (
  SELECT contact_id, question_id, unnest(CASE
    WHEN regexp_full_match(answer, '\s*\[\s*((''[^'']*''|"[^"]*")\s*(,\s*(''[^'']*''|"[^"]*")\s*)*)?\]\s*')
    THEN list_transform(regexp_extract_all(answer, '''[^'']*''|"[^"]*"'), lambda s: s[2:-2])
    ELSE [answer] END) AS choice
  FROM latest
),
options AS (
  SELECT DISTINCT contact_id, question_id, lower(regexp_replace(choice, '^\s+|\s+$', '', 'g')) AS option FROM choices
),
kept AS (SELECT * FROM options WHERE option NOT IN ('', 'blank')),
answered AS (SELECT question_id, count(DISTINCT contact_id) AS contacts FROM kept GROUP BY question_id)
SELECT q.survey_id, q.id AS question_id, q.question, k.option, count(*) AS respondents, count(*) / any_value(a.contacts) AS share
FROM kept k JOIN answered a USING (question_id) JOIN survey_questions q ON q.id = k.question_id
GROUP BY q.survey_id, q.id, q.question, k.option
