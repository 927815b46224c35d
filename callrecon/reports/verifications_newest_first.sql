SELECT id, main_contact, updated_at,
       row_number() OVER (ORDER BY updated_at DESC NULLS LAST, id DESC) AS position
FROM sales_verification
