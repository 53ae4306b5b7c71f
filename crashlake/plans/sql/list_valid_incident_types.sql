SELECT type_id, spelling, incident_type, type_category, risk_level FROM incident_type_catalog
WHERE load_date = (SELECT max(load_date) FROM incident_type_catalog) AND is_valid = 1
ORDER BY type_id
