WITH pairs AS (
  SELECT c.id,
         regexp_replace(coalesce(c.phone, ''), '[^0-9]', '', 'g') AS main_contact,
         c.updated_at, p.survey_id, p.country, p.start, p.activator_label, p.activator_id,
         p.survey_region, p.survey_channel, p.sn_mod, p.product_name,
         CASE WHEN c.name IS NULL THEN NULL
              WHEN strpos(c.name, ' ') = 0 THEN c.name
              ELSE substr(c.name, 1, strpos(c.name, ' ') - 1) END AS first_name,
         p.alternative_phone_label, p.residence_level1, p.residence_level2, p.residence_level3,
         p.preferred_language_to_be_called, p.submission_time, p.territory_sales_manager,
         p.team_leader, p.processing_date, p.created_at, p.call_attempts, p.notes, p.is_verified,
         CASE WHEN strpos(c.name, ' ') = 0 THEN NULL
              ELSE substr(c.name, strpos(c.name, ' ') + 1) END AS last_name,
         p.cx_agent, p.follow_up_agent, p.preferred_time_to_be_called,
         p.preferred_time_to_be_called_cx, p.status, p.last_call_time, p.recent_disposition,
         p.priority, p.verification_type, p.biomass_prospect_delivery_date, p.metadata,
         'call_disposition' AS source_callsheet, p.id AS verification_id
  FROM calls_report_accumulated c
  JOIN sales_verification p ON c.phone = p.main_contact
  WHERE c.created_at > TIMESTAMP '2025-01-01 00:00:00'
    AND p.verification_type = 'SALES_VERIFICATION'
)
SELECT * FROM pairs
QUALIFY row_number() OVER (PARTITION BY main_contact
                           ORDER BY updated_at DESC NULLS LAST, id DESC, verification_id DESC) = 1
