SELECT id, first_name, last_name, phone
FROM contacts
WHERE created_at > TIMESTAMP '2025-01-01 00:00:00'
