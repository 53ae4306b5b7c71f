SELECT district_id, incident_year, district_name, COUNT(*) AS incidents FROM enriched_incidents GROUP BY ALL
