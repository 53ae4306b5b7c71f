SELECT severity, COUNT(*) AS incidents FROM enriched_incidents
GROUP BY severity ORDER BY incidents DESC, severity ASC NULLS LAST
