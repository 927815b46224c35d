WITH r AS (
  SELECT id, country AS raw_country,
         upper(regexp_replace(
           CASE country WHEN 'Democratic Republic of Congo' THEN 'DRC' WHEN 'COD' THEN 'DRC'
                        WHEN 'MDG' THEN 'MADAGASCAR' ELSE country END,
           '^\s+|\s+$', '', 'g')) AS t
  FROM sales_verification
)
SELECT id, raw_country,
       CASE t WHEN 'KEN' THEN 'KENYA' WHEN 'KENYA' THEN 'KENYA' WHEN 'DRC' THEN 'DRC'
              WHEN 'MOZ' THEN 'MOZAMBIQUE' WHEN 'MOZAMBIQUE' THEN 'MOZAMBIQUE'
              WHEN 'MWI' THEN 'MALAWI' WHEN 'MALAWI' THEN 'MALAWI'
              WHEN 'NGA' THEN 'NIGERIA' WHEN 'NIGERIA' THEN 'NIGERIA'
              WHEN 'TANZANIA' THEN 'TANZANIA' WHEN 'ZAMBIA' THEN 'ZAMBIA'
              WHEN 'MADAGASCAR' THEN 'MADAGASCAR' END AS country
FROM r
