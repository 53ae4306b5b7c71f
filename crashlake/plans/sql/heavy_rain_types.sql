SELECT incident_type, type_category, COUNT(*) AS incidents FROM enriched_incidents
WHERE rain_band = 'LLUVIA FUERTE'
GROUP BY ALL ORDER BY incidents DESC, incident_type ASC NULLS LAST, type_category ASC NULLS LAST
