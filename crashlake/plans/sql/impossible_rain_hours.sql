SELECT incident_date, rain_mm, rainy_hours, rain_band, COUNT(*) AS incidents FROM enriched_incidents
WHERE rainy_hours > 24 GROUP BY ALL ORDER BY rainy_hours DESC, incident_date ASC
