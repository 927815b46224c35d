SELECT verification_type, count(*) AS rows,
       coalesce(verification_type = 'SALES_VERIFICATION', false) AS kept
FROM sales_verification
GROUP BY verification_type
