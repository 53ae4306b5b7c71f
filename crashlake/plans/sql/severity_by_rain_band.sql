SELECT COALESCE(rain_band, 'SIN DATO CLIMA') AS rain_band, severity, COUNT(*) AS incidents
FROM enriched_incidents GROUP BY ALL
