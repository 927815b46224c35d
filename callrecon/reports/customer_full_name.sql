SELECT id,
       regexp_replace(
         concat(regexp_replace(coalesce(first_name, ''), '^\s+|\s+$', '', 'g'), ' ',
                regexp_replace(coalesce(last_name, ''), '^\s+|\s+$', '', 'g')),
         '^\s+|\s+$', '', 'g') AS name
FROM sales_verification
