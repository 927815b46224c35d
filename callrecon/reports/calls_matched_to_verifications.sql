SELECT c.id AS call_id, p.id AS verification_id, c.phone AS phone,
       c.created_at AS call_created_at, c.updated_at AS call_updated_at
FROM calls_report_accumulated c
JOIN sales_verification p ON c.phone = p.main_contact
WHERE c.created_at > TIMESTAMP '2025-01-01 00:00:00'
  AND p.verification_type = 'SALES_VERIFICATION'
