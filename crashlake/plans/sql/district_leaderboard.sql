SELECT district_id, COALESCE(district_name, 'SIN CATALOGO') AS district_name, zone, incidents FROM (
    SELECT district_id, district_name, zone, COUNT(*) AS incidents FROM enriched_incidents
    GROUP BY ALL ORDER BY incidents DESC, district_id ASC NULLS LAST, district_name ASC NULLS LAST, zone ASC NULLS LAST
    LIMIT 15
) ORDER BY incidents DESC, district_id ASC NULLS LAST
