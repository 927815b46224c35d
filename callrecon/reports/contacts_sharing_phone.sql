WITH c AS (SELECT id, regexp_replace(phone, '^\+', '') AS phone FROM contacts WHERE phone IS NOT NULL)
SELECT phone, count(*) AS contacts, min(id) AS min_id, max(id) AS max_id
FROM c GROUP BY phone HAVING count(*) >= 2
