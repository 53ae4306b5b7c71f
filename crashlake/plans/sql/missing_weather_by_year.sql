SELECT incident_year, COUNT(*) AS incidents FROM enriched_incidents
WHERE rain_mm IS NULL OR rainy_hours IS NULL OR rain_band IS NULL
GROUP BY incident_year ORDER BY incident_year
