SELECT district_id, COUNT(*) AS incidents FROM enriched_incidents WHERE district_name IS NULL
GROUP BY district_id ORDER BY incidents DESC, district_id ASC NULLS LAST
