WITH r AS (
  SELECT regexp_replace(coalesce(main_contact, ''), '[^0-9]', '', 'g') AS main_contact,
         id, updated_at, sn_mod, recent_disposition
  FROM sales_verification
  WHERE verification_type = 'SALES_VERIFICATION'
)
SELECT main_contact, id, updated_at, sn_mod, recent_disposition
FROM r
QUALIFY row_number() OVER (PARTITION BY main_contact ORDER BY updated_at DESC NULLS LAST, id DESC) = 1
