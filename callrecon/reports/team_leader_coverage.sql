SELECT count(*) AS rows,
       count(v.team_leader) AS own,
       count(*) FILTER (WHERE v.team_leader IS NULL AND r.team_leader IS NOT NULL) AS filled,
       count(*) FILTER (WHERE coalesce(v.team_leader, r.team_leader) IS NULL) AS missing
FROM sales_verification v
LEFT JOIN registrations_surveys r ON v.survey_id = r.id
