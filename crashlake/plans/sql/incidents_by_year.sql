SELECT incident_year, COUNT(*) AS incidents FROM enriched_incidents
GROUP BY incident_year ORDER BY incidents DESC, incident_year ASC NULLS LAST
