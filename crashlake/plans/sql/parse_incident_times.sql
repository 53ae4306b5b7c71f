SELECT DISTINCT time_raw, incident_ts FROM parsed_incidents WHERE time_raw IS NOT NULL
