SELECT id, survey_id, verification_type
FROM sales_verification v
WHERE survey_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM registrations_surveys r WHERE r.id = v.survey_id)
