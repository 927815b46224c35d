SELECT name, phone, sn_mode, call_status, sn_cc, cc_phone, cc_name, cc_alternative_phone,
       call_max_date, start_date, call_agent, call_attempts, primary_fuel, country, source_callsheet
FROM historical_call_sheet
