WITH calls AS (SELECT DISTINCT ON (id) id, phone, created_at FROM calls_report_accumulated),
stored AS (
  SELECT 'registrations_surveys' AS source_table, id, main_contact AS raw, created_at FROM registrations_surveys
  UNION ALL SELECT 'contacts', id, phone, created_at FROM contacts
  UNION ALL SELECT 'calls_report_accumulated', id, phone, created_at FROM calls
  UNION ALL SELECT 'sales_verification', id, main_contact, created_at FROM sales_verification
  UNION ALL SELECT 'survey_responses', r.id, c.phone, r.created_at FROM survey_responses r JOIN contacts c ON c.id = r.contact_id
),
events AS (
  SELECT regexp_replace(coalesce(raw, ''), '[^0-9]', '', 'g') AS phone, created_at AS event_at, source_table, id AS source_id FROM stored
)
SELECT phone, row_number() OVER w AS position, event_at, source_table, source_id,
       (epoch_us(event_at) - epoch_us(lag(event_at) OVER w)) / 86400000000.0 AS days_since_previous
FROM events WHERE phone <> ''
WINDOW w AS (PARTITION BY phone ORDER BY event_at, source_table, source_id)
