SELECT incident_date, rain_band, rain_mm, rainy_hours, COUNT(*) AS incidents FROM enriched_incidents
GROUP BY ALL ORDER BY incidents DESC, incident_date ASC
