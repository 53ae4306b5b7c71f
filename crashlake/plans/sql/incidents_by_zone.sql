SELECT zone, COUNT(*) AS incidents FROM enriched_incidents GROUP BY zone ORDER BY incidents DESC, zone ASC NULLS LAST
