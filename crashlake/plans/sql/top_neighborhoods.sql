SELECT neighborhood, COUNT(*) AS incidents FROM enriched_incidents
GROUP BY neighborhood ORDER BY incidents DESC, neighborhood ASC NULLS LAST LIMIT 20
