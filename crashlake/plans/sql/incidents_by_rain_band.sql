SELECT COALESCE(rain_band, 'SIN DATO CLIMA') AS rain_band, COUNT(*) AS incidents FROM enriched_incidents
GROUP BY 1 ORDER BY incidents DESC, rain_band ASC NULLS LAST
