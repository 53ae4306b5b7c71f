SELECT * FROM incident_types
