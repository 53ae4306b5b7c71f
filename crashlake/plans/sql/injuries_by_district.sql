SELECT district_id, district_name, zone, COUNT(*) AS injury_incidents FROM enriched_incidents
WHERE severity = 'CON HERIDOS'
GROUP BY ALL ORDER BY injury_incidents DESC, district_id ASC NULLS LAST, district_name ASC NULLS LAST, zone ASC NULLS LAST
