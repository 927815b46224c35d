SELECT main_contact AS phone, count(*) AS registrations,
       count(DISTINCT sn_mod) AS distinct_serials,
       arg_max_null(sn_mod, id) AS latest_serial
FROM registrations_surveys
WHERE main_contact IS NOT NULL
GROUP BY main_contact
HAVING count(DISTINCT sn_mod) >= 2
