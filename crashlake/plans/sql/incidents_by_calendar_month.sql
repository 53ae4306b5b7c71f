SELECT incident_month, COUNT(*) AS incidents, COUNT(DISTINCT incident_year) AS years,
    COUNT(*) / COUNT(DISTINCT incident_year) AS incidents_per_year
FROM enriched_incidents GROUP BY incident_month ORDER BY incident_month
