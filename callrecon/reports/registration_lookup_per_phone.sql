SELECT main_contact AS phone, id AS survey_id, sn_mod, team_leader
FROM registrations_surveys
WHERE main_contact IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY main_contact ORDER BY id DESC) = 1
