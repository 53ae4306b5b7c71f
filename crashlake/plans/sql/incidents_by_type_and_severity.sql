SELECT incident_type, severity, COUNT(*) AS incidents FROM enriched_incidents GROUP BY ALL
