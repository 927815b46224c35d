SELECT v.id, v.survey_id, coalesce(v.team_leader, r.team_leader) AS team_leader,
       (v.team_leader IS NULL AND r.team_leader IS NOT NULL) AS filled
FROM sales_verification v
LEFT JOIN registrations_surveys r ON v.survey_id = r.id
