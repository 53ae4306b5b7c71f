SELECT incident_year, incident_month, COALESCE(rain_band, 'SIN DATO CLIMA') AS rain_band, COUNT(*) AS incidents
FROM enriched_incidents GROUP BY ALL
