WITH r AS (
  SELECT regexp_replace(coalesce(main_contact, ''), '[^0-9]', '', 'g') AS main_contact, created_at
  FROM sales_verification WHERE verification_type = 'SALES_VERIFICATION'
)
SELECT main_contact, count(*) AS records, min(created_at) AS first_created_at,
       max(created_at) AS last_created_at
FROM r WHERE main_contact <> ''
GROUP BY main_contact HAVING count(*) >= 2
