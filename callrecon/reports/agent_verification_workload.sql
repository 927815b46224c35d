WITH r AS (
  SELECT cx_agent, call_attempts,
         regexp_replace(coalesce(main_contact, ''), '[^0-9]', '', 'g') AS phone
  FROM sales_verification WHERE verification_type = 'SALES_VERIFICATION'
)
SELECT cx_agent, count(*) AS records, count(DISTINCT nullif(phone, '')) AS phones,
       CAST(coalesce(sum(call_attempts), 0) AS BIGINT) AS attempts
FROM r GROUP BY cx_agent
