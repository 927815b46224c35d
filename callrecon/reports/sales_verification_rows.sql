SELECT id, regexp_replace(coalesce(main_contact, ''), '[^0-9]', '', 'g') AS main_contact,
       updated_at, survey_id, country, start, activator_label, activator_id, survey_region,
       survey_channel, sn_mod, product_name, first_name, alternative_phone_label,
       residence_level1, residence_level2, residence_level3, preferred_language_to_be_called,
       submission_time, territory_sales_manager, team_leader, processing_date, created_at,
       call_attempts, notes, is_verified, last_name, cx_agent, follow_up_agent,
       preferred_time_to_be_called, preferred_time_to_be_called_cx, status, last_call_time,
       recent_disposition, priority, verification_type, biomass_prospect_delivery_date, metadata,
       'sales_verification' AS source_callsheet
FROM sales_verification
WHERE verification_type = 'SALES_VERIFICATION'
